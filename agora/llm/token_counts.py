"""Exact token counts at every prefix of a text, from one pass of dynamic programming.

In byte-pair encoding, a text's encoding without its last token is the encoding of
the text without that token's bytes. The last token of every prefix therefore
follows from shorter prefixes: it is the one vocabulary entry that ends there and
is compatible with the last token before it. The counts are stored as one signed
byte per character, the change that the character makes, and answer truncation
and budget questions later without encoding anything again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Pieces that byte-level tokenizers encode separately.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Runs whose prefix counts don't depend on their surroundings: white space goes with
# what follows it, since the last space joins the next word.
_RUN = regex.compile(
    rf"(?:\s*[^\S ])?(?:{'|'.join(CONTRACTIONS)})|\s*\p{{L}}+|\s*\p{{N}}+|\s*[^\s\p{{L}}\p{{N}}]+|\s+"
)
_BLANK = regex.compile(r"\s*")

#: Longer runs, such as encoded data and Chinese text, seldom come twice.
LONGEST_REMEMBERED = 64


class _Memo(dict):
    """Values made on first use. It starts anew when it holds ``most`` and doesn't remember long texts, which bounds its memory."""

    def __init__(self, make: Callable, most: int = 1_000_000) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self.make(key)
        if not isinstance(key, str) or len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files: printable
    Latin-1 bytes stand for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter:
    """Counts the tokens of all prefixes of a text for one byte-level BPE vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        added = spec["added_tokens"]
        if not plain or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        symbols = _byte_symbols()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {tuple(bytes(symbols[c] for c in part) for part in pair): i for i, pair in enumerate(pairs)}
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        entries = {bytes(symbols[c] for c in t) for t in spec["model"]["vocab"] if t not in special}
        self.tokens = [b"", *sorted(t for t in entries if self._encode(t) == [t])]
        self.ending = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens[1:], 1):
            self.ending.add_word(token.decode("latin-1"), (number, len(token) - 1))
        self.ending.make_automaton()
        self.compatible, self.runs = _Memo(self._fits), _Memo(self._run)

    def _encode(self, piece: bytes) -> list[bytes]:
        """Plain merging, for pieces of one or two tokens."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _prefixes(self, piece: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... characters of a separately encoded piece."""
        data = piece.encode("utf-8", "surrogatepass")
        counts, last = [0] * (len(data) + 1), [0] * (len(data) + 1)
        compatible = self.compatible
        for end, (token, reach) in self.ending.iter(data.decode("latin-1")):
            if counts[end + 1]:
                continue
            pair = last[end - reach] << 20 | token
            if compatible[pair]:
                last[end + 1] = token
                counts[end + 1] = counts[end - reach] + 1
        if len(data) == len(piece):
            return counts
        return [n for n, byte in zip(counts, data) if byte & 0xC0 != 0x80] + counts[-1:]

    def _fits(self, pair: int) -> bool:
        """Whether two tokens, side by side, stay as they are; any token may come first."""
        before, token = self.tokens[pair >> 20], self.tokens[pair & 0xFFFFF]
        return self._encode(before + token) == [before, token][not before :]

    def _run(self, run: str) -> bytes:
        """The change of the token count at each character of a run."""
        blanks = _BLANK.match(run).end()
        core = run[blanks:]
        joined = bool(core) and run[blanks - 1 : blanks] == " "
        counts = self._prefixes(run if joined and blanks == 1 else run[:blanks])
        if joined and blanks > 1:
            before = counts[blanks - 1]
            counts += [before + n for n in self._prefixes(run[blanks - 1 :])[2:]]
        elif core and not joined:
            before = counts[blanks - 1] + self._prefixes(run[blanks - 1])[-1] if blanks else 0
            after = self._prefixes(core)
            if core in CONTRACTIONS:  # until it is complete, the apostrophe stands alone
                after[2:-1] = [after[1] + n for n in self._prefixes(core[1:-1])[1:]]
            counts += [before + n for n in after[1:]]
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])

    def steps(self, text: str) -> bytes:
        """For each character, how many tokens more (or fewer) the text has up to and with it."""
        pieces = self.special.split(text) if self.special else [text]
        out = []
        for i, piece in enumerate(pieces):
            if i % 2 == 0:
                runs = _RUN.findall(piece)
                out += map(self.runs.__getitem__, runs)
                continue
            tail, counts = runs[-1] if runs else "", []
            for end in range(len(piece)):
                part = b"".join(map(self.runs.__getitem__, _RUN.findall(tail + piece[:end])))
                counts.append(int(np.frombuffer(part, np.int8).sum()))
            out.append(np.diff([*counts, counts[0] + 1]).astype(np.int8).tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``steps`` of every document, for a byte-level BPE ``vocabulary`` file.

    ``n_tokens`` is what the vocabulary's own library returns for the whole text, with
    special strings in a text as special tokens and none added. ``steps`` holds one
    signed byte per character, see :func:`tokens_before` and :func:`characters_within`.
    NULL counts as empty: no tokens, no steps. Every process must be able to open
    ``vocabulary``. Other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                steps = [counter.steps(text.as_py() or "") for text in part.column(1)]
                sizes = pc.binary_length(part.column(1).cast(pa.large_binary())).fill_null(0)
                totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), sizes, pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                    ["doc_id", "n_bytes", "n_tokens", "steps"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, steps binary")


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, characters: pd.Series) -> pd.Series:
    """How many tokens the first ``characters`` characters of a text have, from its stored ``steps``."""
    return pd.Series([int(np.frombuffer(s[: max(0, n)], np.int8).sum(dtype=np.int64)) for s, n in zip(steps, characters)])


@F.pandas_udf(LongType())
def characters_within(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """The length of the longest prefix of a text that has at most ``budget`` tokens, from its stored ``steps``."""
    out = []
    for changes, most in zip(steps, budget):
        fits = np.flatnonzero(np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64) <= most)
        out.append(int(fits[-1]) + 1 if len(fits) else 0)
    return pd.Series(out, dtype="int64")
