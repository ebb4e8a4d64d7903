"""Secrets in texts: a trigram index picks the rows that a rule's pattern can match at all.

From each pattern follows a Boolean query over trigrams: every match of ``AKIA[A-Z0-9]+``
holds ``aki`` and ``kia``. An inverted index lists, for each trigram of these queries, the
documents that hold it. Merging its lists by document answers the queries, and only the
documents they name are searched by the pattern. A pattern without mandatory trigrams, like a
run of hexadecimal digits, is searched for in every text.

All work on texts is done by DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import free_name

MOST_STRINGS = 64  # alternatives that a part of a pattern is written out to


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a text must hold for the pattern to match, in lower case: for each entry, at least
    one of its lists of trigrams in full. An empty query says nothing about the text."""
    clauses: list[list[list[str]]] = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in strings}
            clauses.append(sorted(sorted(x) for x in sets if not any(y < x for y in sets)))

    def written_out(part) -> set[str] | None:
        """All strings that the part of the parsed pattern matches, if they are few."""
        kind, value = str(part[0]), part[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(x[0]) == "LITERAL" for x in value):
            return {chr(x[1]).lower() for x in value}
        if kind == "SUBPATTERN":
            return sequence(value[-1])
        if kind == "BRANCH":
            found = [sequence(x) for x in value[1]]
            return None if None in found else set().union(*found)
        if kind == "MAX_REPEAT" and value[1] == 1:
            found = sequence(value[2])
            return None if found is None else found | ({""} if value[0] == 0 else set())
        return None

    def sequence(parts) -> set[str] | None:
        strings = {""}
        for part in parts:
            found = written_out(part)
            if found is None or len(strings) * len(found) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, found)}
        return strings

    strings = {""}
    for part in re._parser.parse(pattern):
        found = written_out(part)
        if found is None or len(strings) * len(found) > MOST_STRINGS:
            close(strings)
            strings = found or {""}
        else:
            strings = {a + b for a, b in product(strings, found)}
    close(strings)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index over the given trigrams: (trigram, doc_id), a row for each text that
    holds the trigram in either case."""
    lowered = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the documents whose trigrams satisfy the queries of some rules."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for string in clause for t in string})
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    lists = trigram_index(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def answered(query) -> Column:
        every = F.lit(True)
        for clause in query:
            one = F.lit(False)
            for string in clause:
                one = one | (F.size(F.array_except(F.array(*map(F.lit, string)), "held")) == 0)
            every = every & one
        return every

    kinds = F.array_compact(F.array(*(F.when(answered(query), F.lit(kind)) for kind, query in queries.items())))
    return lists.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches in ``text``, leftmost first and without overlap, as structs (start,
    order, end, kind) in characters. Their places follow from the lengths of the matches and
    of the pieces between them."""
    text, pattern = F.coalesce("text", F.lit("")), F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(so_far, part):
        start = so_far["at"] + F.length(part["2"])
        end = start + F.length(part["0"])
        found = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                                 F.lit(rule.kind).alias("kind")))
        kept = F.when(F.length(part["1"]) >= rule.least, F.concat(so_far["spans"], found)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    parts = F.arrays_zip(matches, F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                         F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)))
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(F.regexp_like(text, pattern), placed).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secrets`` to every row: structs (start, order, end, kind) sorted by start, then by
    the order of the rules; character offsets, the end exclusive.

    Rows and other columns stay as they are, except that a column named ``secrets`` is
    replaced. A null or empty text has no secrets."""
    found_in, kinds = (free_name(docs, name) for name in ("found_in", "kinds"))
    chosen = candidates(docs.select("doc_id", "text"), rules).withColumnsRenamed({"doc_id": found_in, "kinds": kinds})
    searched = docs.drop("secrets").join(chosen, F.col("doc_id").eqNullSafe(F.col(found_in)), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = [F.when(F.array_contains(kinds, rule.kind), _spans(rule, k)).otherwise(none)
             if trigram_query(rule.pattern) else _spans(rule, k) for k, rule in enumerate(rules)]
    return searched.withColumn("secrets", F.array_sort(F.concat(*found))).drop(found_in, kinds)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "<secret>") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mask``.
    Secrets that overlap are replaced together."""
    def add(so_far, span):
        between = F.substr(F.col("text"), so_far["at"] + 1, span["start"] - so_far["at"])
        out = F.when(span["start"] >= so_far["at"], F.concat(so_far["out"], between, F.lit(mask))).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), out.alias("out"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                         lambda x: F.concat(x["out"], F.substr(F.col("text"), x["at"] + 1)))
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return find_secrets(docs, rules).withColumn("text", text).select(*docs.columns)
