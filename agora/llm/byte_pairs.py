"""Byte-level BPE encoding and decoding with Spark's own higher-order functions.

A word is its array of bytes, held as text with one character per token. Encoding folds
ranked merges over it: each step looks up all neighbouring pairs in a literal rank
map, and joins every occurrence of the best one, and of the next ones as long as no
token just made can have a better merge. Distinct frequent words are encoded
once and travel to the tasks as a second literal map; the rest are folded where they
occur. Decoding looks up the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pieces of a text that are encoded separately. White space is Unicode's, as (?U) says.
PIECES = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
# Tokens are characters in the order of their ranks, from this one on. Those before it stand for no token.
_FIRST = 256
# Every two neighbouring characters.
_PAIRS = r"(?s)(?=(..))"
# Characters after those of all tokens: a limit that excludes no merge, and the mark of a step without merges.
_NO_LIMIT, _NO_MERGE = "\ue000", "\ue001"


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file, one ``base64 rank`` per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


Table = tuple[Column, int]


def _literal_map(spark: SparkSession, entries: DataFrame) -> Table:
    """``key`` and ``value`` of ``entries`` as one value of the plan, and its number of parts.

    The value is an array of small maps, found by the hash of the key. Keys must differ.
    """
    parts = ["{}"] * (entries.count() // 2 + 1)
    pair = F.struct("key", "value")
    found = entries.groupBy(F.pmod(F.hash("key"), F.lit(len(parts))).alias("part")).agg(F.map_from_entries(F.collect_list(pair)).alias("map"))
    for part, text in found.select("part", F.to_json("map")).toLocalIterator():
        parts[part] = text
    return _literal(spark, "[" + ",".join(parts) + "]", "array<map<string,string>>"), len(parts)


def _literal(spark: SparkSession, text: str, kind: str) -> Column:
    """A large constant, as a subquery: the plan shows its name, and tasks get its value as a literal.

    Higher-order functions take it as a column that is used once, which the optimizer
    replaces by the subquery itself.
    """
    return spark.createDataFrame([(text,)], "text string").select(F.from_json("text", kind)).scalar()


def _look_up(table: Table, key: Column) -> Column:
    return F.get(table[0], F.pmod(F.hash(key), F.lit(table[1])))[key]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _fold(word: Column, of_bytes: str, merges: Table) -> Column:
    """The tokens of a word, one character each.

    ``of_bytes`` has the token of each single byte. ``merges`` maps two neighbouring
    tokens to the token they make, followed by themselves and the last token that can be
    made before one of which the new token is a part. The state is that limit, the least
    of all merges in a step, followed by the tokens.
    """
    latin = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")
    tokens = F.translate(latin, "".join(map(chr, range(256))), of_bytes)

    def rest(state: Column) -> Column:
        return F.substring(state, 2, 2**31 - 1)

    def merge(state: Column, found: Column) -> Column:
        limit = F.least(F.substring(state, 1, 1), F.substring(found, 4, 1))
        merged = F.concat(limit, F.replace(rest(state), F.substring(found, 2, 2), F.substring(found, 1, 1)))
        return F.when(found < state, merged).otherwise(state)

    def step(state: Column, _: Column) -> Column:
        pairs = F.regexp_extract_all(rest(state), F.lit(_PAIRS), F.lit(1))
        found = F.sort_array(F.transform(pairs, lambda pair: _look_up(merges, pair)))
        return F.when(state >= _NO_MERGE, state).otherwise(F.aggregate(found, F.concat(F.lit(_NO_MERGE), rest(state)), merge))

    return F.aggregate(F.sequence(F.lit(1), F.length(latin)), F.concat(F.lit(_NO_LIMIT), tokens), step, rest)


class Codec:
    """Encodes and decodes texts with the ranks of one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.ranks = read_ranks(path)
        self.symbols = {p: chr(_FIRST + r) for p, r in self.ranks.items()}
        self.of_bytes = "".join(self.symbols[bytes([b])] for b in range(256))
        if max(self.ranks.values()) + _FIRST >= 0xD800:
            raise ValueError("vocabularies of more than 55,000 entries have no room in one character per token")
        splits = ((p[:i], p[i:], s) for p, s in self.symbols.items() for i in range(1, len(p)))
        pairs = [(self.symbols[a], self.symbols[b], s) for a, b, s in splits if a in self.symbols and b in self.symbols]
        # Entries are made of older ones, so an older entry is complete before its newer part exists.
        limits: dict[str, str] = {}
        for a, b, made in pairs:
            for part in (a, b):
                if made > part:
                    limits[part] = min(limits.get(part, _NO_LIMIT), chr(ord(made) - 1))
        rows = [(a + b, made + a + b + limits.get(made, _NO_LIMIT)) for a, b, made in pairs]
        self.merges = _literal_map(spark, spark.createDataFrame(rows, "key string, value string"))

    def _whole_words(self) -> DataFrame:
        """Entries that are text; a word equal to an entry is one token, whatever the merges say."""
        rows = []
        for piece, symbol in self.symbols.items():
            try:
                rows.append((piece.decode(), symbol))
            except UnicodeDecodeError:
                pass
        return self.spark.createDataFrame(rows, "key string, value string")

    def frequent_words(self, texts: DataFrame, most: int) -> DataFrame:
        """Up to about ``most`` of the most frequent words of ``texts``, encoded."""
        words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(PIECES), F.lit(0))).alias("word"))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
        sizes = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n"))
        least, total = 10_001, 0
        for n, words_of in sizes.collect():
            total += words_of
            if total > most:
                break
            least = n
        merges, parts = self.merges
        tokens = _let(F.col("merges"), lambda merges: _fold(F.col("word"), self.of_bytes, (merges, parts)))
        chosen = counts.where(F.col("n") >= least).withColumn("merges", merges)
        return chosen.select(F.col("word").alias("key"), tokens.alias("value"))

    def encode(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent: int = 300_000) -> DataFrame:
        """``doc_id`` and ``ids``, an array of token ids, of every document.

        The ids are those of the vocabulary's own library without special tokens. A NULL
        or empty text has no ids. The ``frequent`` most common words are encoded once, which
        changes the time but not the result; a single word of very many different
        letters takes time with the square of its length. Other columns are ignored.
        """
        texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        whole = self._whole_words()
        known = self.frequent_words(texts, frequent).join(whole, "key", "left_anti").unionAll(whole).checkpoint()
        table, parts = _literal_map(self.spark, known)

        def encoded(known: Column, merges: Column) -> Column:
            words = F.regexp_extract_all("text", F.lit(PIECES), F.lit(0))
            found = F.transform(words, lambda w: F.coalesce(_look_up((known, parts), w), _fold(w, self.of_bytes, (merges, self.merges[1]))))
            return F.array_join(found, "")

        tokens = _let(F.col("known"), lambda known: _let(F.col("merges"), lambda merges: encoded(known, merges)))
        split = F.when(F.col("tokens") == "", F.array().cast("array<string>")).otherwise(F.split("tokens", ""))
        texts = texts.withColumns({"known": table, "merges": self.merges[0]})
        return texts.select("doc_id", tokens.alias("tokens")).select("doc_id", F.transform(split, lambda token: F.ascii(token) - _FIRST).alias("ids"))

    def decode(self, encoded: DataFrame, ids_column: str = "ids", data_column: str = "data") -> DataFrame:
        """``encoded`` with the bytes that its ids stand for in ``data``; NULL if an id is NULL or unknown."""
        pieces: list[str | None] = [None] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = piece.hex()
        table = _literal(self.spark, json.dumps(pieces), "array<string>")
        digits = _let(F.col("_pieces"), lambda pieces: F.array_join(F.transform(ids_column, lambda i: F.get(pieces, i)), "", "?"))
        return encoded.withColumn("_pieces", table).select(*encoded.columns, F.unhex(digits).alias(data_column))
