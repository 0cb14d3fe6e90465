"""A plain sequential replay of the forum's rules, the brute-force check of the
window-based jobs. It walks the whole log in (time, id) order, one event at a time."""

from collections import defaultdict

import pandas as pd

from conftest import duck


def replay(root: str) -> pd.DataFrame:
    con = duck(root)
    events = con.execute(
        """
        SELECT DISTINCT l.id, l.user_id, l.time, l.status_type_id, a.title AS action, s.name AS status
        FROM logs l LEFT JOIN action_type a ON a.id = l.action_id
        LEFT JOIN status_type s ON s.id = l.status_type_id
        ORDER BY l.time, l.id
        """
    ).df()
    registered = set()
    logged_in = defaultdict(bool)
    owned = defaultdict(int)
    forum = 0
    out = []
    for rec in events.itertuples(index=False):
        uid = None if pd.isna(rec.user_id) else int(rec.user_id)
        act = rec.action
        reg = uid is not None and uid in registered
        li = uid is not None and logged_in[uid]
        ut = owned[uid] if uid is not None else 0
        expected = None
        if act == "first_visit":
            expected = True
        elif act == "registration":
            expected = uid is None or not reg
        elif act == "login":
            expected = reg and not li
        elif act == "logout":
            expected = li
        elif act == "create_topic":
            expected = li
        elif act in ("view_topic", "write_message"):
            expected = forum > 0
        elif act == "delete_topic":
            expected = li and ut > 0
        row = [int(rec.id), uid, reg, li, ut, forum, act, rec.status,
               None if expected is None else ("success" if expected else "error"), rec.time]
        out.append(row)
        if uid is None:
            row += [False, forum]
            continue
        if act == "registration" and not reg:
            registered.add(uid)
            logged_in[uid] = True
        elif act == "login" and reg:
            logged_in[uid] = True
        elif act == "logout" and reg:
            logged_in[uid] = False
        elif act == "create_topic" and li:
            owned[uid] += 1
            forum += 1
        elif act == "delete_topic" and li and owned[uid] > 0:
            owned[uid] -= 1
            forum -= 1
        row += [logged_in[uid], forum]
    return pd.DataFrame(out, columns=["id", "user_id", "registered", "logged_in", "user_topics",
                                      "forum_topics", "action", "status", "expected_status", "time",
                                      "logged_in_after", "forum_after"])
