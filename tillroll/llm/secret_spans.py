"""Secrets in texts, found through a trigram inverted index.

From each rule's regular expression follows which trigrams a matching text must
have: a Boolean query of clauses, each a set of trigrams.  The index lists the
documents (the postings) of each trigram that any query names.  Where the
postings of a clause intersect, the rule's expression is run to verify and to find
the spans.  A rule without mandatory trigrams, such as a long run of hexadecimal
digits, is run on every text.

Everything is built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import KEY, key_columns

Clauses = list[frozenset[str]]
#: More alternatives than this for one stretch of an expression are not spelled out.
SPELLED = 64
#: Items in a stretch of a running sum.
STRETCH = 256
#: Texts are redacted in pages of two to this power characters.
PAGE_BITS = 10


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the group that has to have some length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats of credentials that name their issuer or kind.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = (*BASE_RULES, *MORE_RULES)


def _clauses(spelled: set[str]) -> Clauses:
    """The trigrams of each spelling; no clause that another one implies."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spelled}
    return [c for c in sets if not any(other < c for other in sets)]


def _walk(parsed, spelled: set[str], found: list[Clauses]) -> set[str]:
    """Follow an expression: ``spelled`` are the ways its current stretch can read; a finished stretch goes to ``found``."""

    def cut() -> set[str]:
        found.append(_clauses(spelled))
        return {""}

    for kind, value in parsed:
        name, ways = str(kind), None
        if name == "LITERAL":
            ways = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            ways = {chr(v).lower() for _, v in value}
        elif name == "AT":
            ways = {""}
        elif name == "SUBPATTERN":
            spelled = _walk(value[3], spelled, found)
            continue
        elif name == "BRANCH":
            # An alternative that breaks off leaves nothing certain about this place.
            each = [(inner := [], _walk(option, {""}, inner)) for option in value[1]]
            ways = None if any(inner for inner, _ in each) else set().union(*(w for _, w in each))
        elif name == "MAX_REPEAT":
            least, most, body = value
            inner: list[Clauses] = []
            once = _walk(body, {""}, inner)
            if not inner and (least, most) == (0, 1):
                ways = once | {""}
            elif not inner and least == most and len(once) ** least <= SPELLED:
                ways = {"".join(p) for p in product(once, repeat=least)}
        if ways is None or len(ways) * len(spelled) > SPELLED:
            spelled = cut()
        else:
            spelled = {a + b for a in spelled for b in ways}
    return spelled


def trigram_query(pattern: str) -> list[Clauses]:
    """What a text that matches ``pattern`` must contain, in lower case.

    All parts hold, and of each part at least one clause: a set of trigrams that
    are all there.  An empty list means that no trigram is mandatory.
    """
    found: list[Clauses] = []
    last = _walk(re._parser.parse(pattern), {""}, found)
    return [part for part in (*found, _clauses(last)) if frozenset() not in part]


def postings(docs: DataFrame, text: Column, key: list[Column], trigrams: list[str]) -> DataFrame:
    """The index: (trigram, ``KEY``) for every document with each of ``trigrams`` in its lower-case text."""
    low = docs.select(*key, F.lower(text).alias("_low"))
    there = F.array_compact(F.array(*[F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select(F.explode(there).alias("trigram"), *KEY)


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(``KEY``, ``_rules``): for each document in the index, the kinds whose queries it satisfies."""
    has = index.groupBy(*KEY).agg(F.collect_set("trigram").alias("_has"))

    def holds(query: list[Clauses]) -> Column:
        every = lambda clause: reduce(and_, (F.array_contains("_has", t) for t in sorted(clause)))
        return reduce(and_, (reduce(or_, map(every, part)) for part in query))

    kinds = [F.when(holds(query), F.lit(r.kind)) for r in rules if (query := trigram_query(r.pattern))]
    return has.select(*KEY, F.array_compact(F.array(*kinds)).alias("_rules")).filter(F.size("_rules") > 0)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, also where ``use`` has it inside other functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` with a number that is 0 at first: ``step`` gives the next number and an output of type ``kind``.

    Each addition to an array copies it, so every stretch of items has an array of its own.
    """
    none = lambda depth: F.array().cast("array<" * depth + kind + ">" * depth)

    def add(state: Column, item: Column) -> Column:
        at, out = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["out"], F.array(out)).alias("out"))

    def add_stretch(state: Column, stretch: Column) -> Column:
        whole = lambda inner: F.struct(inner["at"].alias("at"), F.concat(state["out"], F.array(inner["out"])).alias("out"))
        return F.aggregate(stretch, F.struct(state["at"].alias("at"), none(1).alias("out")), add, whole)

    def cut(held: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), F.lit(STRETCH))
        return F.transform(firsts, lambda first: F.slice(held, first, STRETCH))

    start = F.struct(F.lit(0).alias("at"), none(2).alias("out"))
    return F.flatten(F.aggregate(_once(items, cut), start, add_stretch, lambda state: state["out"]))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """The matches of ``rule`` as structs of start, rule number, end, in code points."""
    pattern = F.lit(rule.pattern)
    hits, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, rule.pattern, -1)
    sized = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    parts = F.arrays_zip(
        F.transform(between, F.length).alias("gap"), F.transform(hits, F.length).alias("hit"), F.transform(sized, F.length).alias("sized")
    )

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + part["gap"]
        end = start + F.coalesce(part["hit"], F.lit(0))
        return end, F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), part["sized"].alias("sized"))

    # The last part is what follows the last match, and has no length of its own.
    found = _running(parts, "struct<start:int,rule:int,end:int,sized:int>", place)
    found = F.filter(found, lambda s: s["sized"] >= rule.least)
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["rule"].alias("rule"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, id_col: str, text_col: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(``_row``, ``_text``, ``_spans``) for each row of ``docs``: the row as a struct, its text, and its secrets.

    Spans are structs of start, rule (its place in ``rules``) and end, in order;
    positions count code points.  A null text is empty and has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = key_columns(F.col(id_col), text)
    wanted = sorted({t for r in rules for part in trigram_query(r.pattern) for clause in part for t in clause})
    chosen = candidates(postings(docs, text, key, wanted), rules)
    rows = docs.select(F.struct("*").alias("_row"), text.alias("_text"), *key).join(chosen, KEY, "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = []
    for number, rule in enumerate(rules):
        verify = F.array_contains("_rules", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        hit = verify & F.col("_text").rlike(rule.pattern)
        found.append(F.when(hit, _spans(F.col("_text"), rule, number)).otherwise(none))
    return rows.select("_row", "_text", F.array_sort(F.concat(*found)).alias("_spans"))


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; a column ``n_chars`` follows the text."""
    text = F.col("_text")

    def keep(at: Column, span: Column) -> tuple[Column, Column]:
        # A span that begins inside the last one only extends it.
        kept = F.when(span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end")))
        return F.greatest(at, span["end"]), kept

    kept = F.array_compact(_running(F.col("_spans"), "struct<start:int,end:int>", keep))
    last = F.struct(F.array_max(F.transform("_spans", lambda s: s["end"])).alias("start"), F.length(text).alias("end"))

    def read(pages: Column) -> Column:
        """The kept stretches; each is looked up in the pages that hold it, not from the text's beginning."""

        def stretch(s: Column) -> Column:
            first = F.shiftright(s["start"], PAGE_BITS)
            held = F.array_join(F.slice(pages, first + 1, F.shiftright(s["end"], PAGE_BITS) - first + 1), "")
            return held.substr(s["start"] - F.shiftleft(first, PAGE_BITS) + 1, s["end"] - s["start"])

        return F.array_join(F.transform(F.concat(kept, F.array(last)), stretch), mark)

    pages = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % (1 << PAGE_BITS)), F.lit(0))
    clean = F.when(F.size("_spans") > 0, _once(pages, read)).otherwise(F.col(f"_row.`{text_col}`"))
    found = find_secrets(docs, id_col, text_col).select("_row", clean.alias("_clean"))
    new = {text_col: F.col("_clean"), "n_chars": F.length("_clean").cast("bigint")}
    return found.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
