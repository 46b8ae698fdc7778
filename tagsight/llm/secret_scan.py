"""Secret scans with an inverted index of trigrams.

From every rule's regular expression follows which trigrams a matching text must contain, as a Boolean query. The
index lists, for the trigrams in these queries, the documents that contain them. Each rule's postings are intersected,
and only documents that remain are searched with its expression. Rules without mandatory trigrams search every text.

The index moves trigrams and ids between machines. Texts move only if the candidates are too many to be sent to them. The
operators use column functions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsight.plans.tables import write_table
from tagsight.session import work_path


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key from its heading to its END line. If that is missing: header fields, lines of base64, and a last short
# line unless it reads like prose. Repeated groups are possessive, as others take stack for every repetition.
KEY_GAP = r"(?:\\[nrt]|[^\w-])*+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{KEY_GAP}[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:\x20*[\w,-]+)*+(?:{KEY_GAP}[A-Za-z0-9+/]{{24,}}+={{0,2}})*+"
    r"(?:(?:\\[nrt]|\s)*+(?![A-Z]?[a-z]*\x20+\w)[A-Za-z0-9+/]++={0,2})?)"
)

RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    # Key formats that services publish.
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("maps", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("payment", r"sk_live_[A-Za-z0-9]+", 0, 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Rule("private_key", PRIVATE_KEY),
]
MOST_STRINGS = 64


def _strings(node) -> set[str] | None:
    """All strings a part of an expression can match, in lower case; None if they are many or unbounded."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[1] == 1:
        inner = _joined(value[2])
        return inner if inner is None or value[0] == 1 else inner | {""}
    return None


def _joined(nodes) -> set[str] | None:
    parts = [_strings(node) for node in nodes]
    if None in parts:
        return None
    found = {"".join(p) for p in product(*parts)}
    return found if len(found) <= MOST_STRINGS else None


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What texts matching ``pattern`` contain: for each outer item, all trigrams of at least one inner list.

    An empty query says nothing, so every text is a candidate. Trigrams are in lower case.
    """
    query, run = [], {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            query.append(sorted(sorted(o) for o in options if not any(other < o for other in options)))

    for node in re._parser.parse(pattern):
        found = _strings(node)
        if found is None or len(found) * len(run) > MOST_STRINGS:
            close()
            run = found or {""}
        else:
            run = {a + b for a, b in product(run, found)}
    close()
    return query


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` for the given trigrams over whole texts, letters in either case."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("doc_id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Intersect the postings for each rule's query: ``(doc_id, kinds)`` for documents that some rule may match."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    every = lambda trigrams: F.size(F.array_except(F.array(*map(F.lit, trigrams)), F.col("held"))) == 0
    some = lambda options: reduce(lambda a, b: a | b, map(every, options))
    fits = [F.when(reduce(lambda a, b: a & b, map(some, query)), F.lit(kind)) for kind, query in queries.items()]
    return held.select("doc_id", F.array_compact(F.array(*fits)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as structs of start, order, kind and end; code points, end exclusive.

    The text between matches gives their places.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = F.transform(whole, lambda m: F.struct(F.char_length(m).alias("n"), F.char_length(m).alias("group")))
    if rule.group:
        groups = F.regexp_extract_all(text, pattern, F.lit(rule.group))
        sized = F.zip_with(whole, groups, lambda m, g: F.struct(F.char_length(m).alias("n"), F.char_length(g).alias("group")))
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda g: F.char_length(g))
    steps = F.zip_with(gaps, sized, lambda gap, m: F.struct(gap.alias("gap"), m.n.alias("n"), m.group.alias("group")))
    none = F.expr("cast(array() as array<struct<start: int, order: int, kind: string, end: int, group: int>>)")

    def add(state: Column, step: Column) -> Column:
        start = state.at + step.gap
        end = start + F.coalesce(step.n, F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"), step.group.alias("group"))
        kept = F.when(step.group >= rule.least, F.array_append(state.spans, span)).otherwise(state.spans)
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state.spans)
    return F.transform(found, lambda s: F.struct(s.start.alias("start"), s.order.alias("order"), s.kind.alias("kind"), s.end.alias("end")))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: all spans, by start and then by the rules' order.

    Rows keep their number and columns; null texts have no spans. Ids may repeat or be null: candidates are then found
    for all rows of the id together, and each text is searched by itself.

    The candidates are written to the shared work folder first. Spark then knows their size: while they are small, it
    sends them to the texts, which stay where they are read.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for options in query for option in options for t in option})
    found = write_table(candidates(trigram_index(docs, trigrams), queries), work_path(docs.sparkSession, "secret_candidates"))
    found = found.withColumnsRenamed({"doc_id": "__id", "kinds": "__kinds"})
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["__id"]), "left")
    return _verified(joined, rules, queries).drop("__id", "__kinds")


def _verified(joined: DataFrame, rules: list[Rule], queries: dict[str, list]) -> DataFrame:
    text, spans = F.coalesce("text", F.lit("")), []
    for order, rule in enumerate(rules):
        at_least = rule.pattern[:-1] + f"{{{rule.least},}}" if re.fullmatch(r"\[[^]]*\]\+", rule.pattern) else rule.pattern
        searched = text.rlike(at_least)
        if rule.kind in queries:
            searched = F.coalesce(F.array_contains("__kinds", rule.kind), F.lit(False)) & searched
        exact = Rule(rule.kind, at_least, rule.group, rule.least)
        spans.append(F.when(searched, rule_spans(text, exact, order)))
    return joined.withColumn("secrets", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every text: ``kind:start:end``, joined by commas."""
    base = [rule.kind for rule in RULES[:3]]
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets by one."""
    found = find_secrets(docs)

    def cut(state: Column, span: Column) -> Column:
        between = F.substr("text", state.at + 1, span.start - state.at)
        piece = F.when(span.start >= state.at, F.concat(state.out, between, F.lit(mask))).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), piece.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", start, cut, lambda s: F.concat(s.out, F.substr("text", s.at + 1)))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")
