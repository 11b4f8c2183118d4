"""Find credentials in text, linking the parts of multipart ones; DataFrame functions only.

Strong findings count on their own: an assignment to a name such as ``password``, an access
identifier, a long hexadecimal string. Weak candidates, a bare 40-character key and a service
address, are ordinary text until their complements stand near them: a key counts next to an
access identifier, an address where an identifier and a secret stand in its scope. The scope is
an interval of ``scope`` code points on both sides of a candidate's start.

Positions are carried along the findings of a text in blocks, so a text with very many findings
takes little more time than its length asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
BARE_KEY = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""https?://[^\x00-\x20"'<>]+"""
KINDS = ("assign", "access", "hex", "key", "endpoint")
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it occurs in the result."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """``items`` cut into about as many arrays as each of them has items."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size),
                       lambda at: F.slice(items, at, size))


def _running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state behind each item when ``step(state, item)`` is carried along ``items``.

    Adding to an array copies it, so the states of a block are gathered apart.
    """
    def last(states: Column) -> Column:
        return F.element_at(states, -1)

    def behind_first(states: Column) -> Column:
        return F.slice(states, 2, F.size(states))

    def add_block(done: Column, block: Column) -> Column:
        states = F.aggregate(block, F.array(last(last(done))),
                             lambda so_far, item: F.concat(so_far, F.array(step(last(so_far), item))))
        return F.concat(done, F.array(states))

    done = F.aggregate(_blocks(items), F.array(F.array(first)), add_block)
    return _with(done, lambda blocks: F.flatten(F.transform(behind_first(blocks), behind_first)))


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches of ``pattern`` as (start, kind, end) in code points, end exclusive.

    The text between matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    # The last pair is the text behind the last match and has no match of its own.
    pairs = F.filter(F.arrays_zip(found.alias("found"), between.alias("gap")), lambda p: p["found"].isNotNull())

    def span(pair: Column, end: Column) -> Column:
        place = F.struct((end - F.length(pair["found"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.when(F.length(F.regexp_extract(pair["found"], pattern, 2)) >= 8, place) if pattern == ASSIGN else place

    def spans(pairs: Column) -> Column:
        ends = _running(pairs, F.lit(0), lambda end, pair: end + pair["gap"] + F.length(pair["found"]))
        return F.array_compact(F.zip_with(pairs, ends, span))

    return F.when(text.rlike(pattern), _with(pairs, spans)).otherwise(F.array().cast(_SPANS))


def _linked(spans: Column, scope: int) -> Column:
    """``spans``, ordered by start, without the weak ones that lack a complement in their scope."""
    def nearest(last: Column, span: Column) -> Column:
        return F.struct(F.when(span["kind"] == 1, span["start"]).otherwise(last["access"]).alias("access"),
                        F.when(span["kind"].isin(0, 3), span["start"]).otherwise(last["secret"]).alias("secret"))

    def none(at: int) -> Column:
        return F.struct(F.lit(at).alias("access"), F.lit(at).alias("secret"))

    before = _running(spans, none(-scope - 1), nearest)
    after = F.reverse(_running(F.reverse(spans), none(2**31 - 1), nearest))

    def counts(site: Column) -> Column:
        def near(part: str) -> Column:
            start = site["span"]["start"]
            return (start - site["before"][part] <= scope) | (site["after"][part] - start <= scope)

        kind = site["span"]["kind"]
        return (kind < 3) | (near("access") & ((kind == 3) | near("secret")))

    sites = F.arrays_zip(spans.alias("span"), before.alias("before"), after.alias("after"))
    return F.transform(F.filter(sites, counts), lambda site: site["span"])


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = 300) -> DataFrame:
    """Add ``strong`` and ``secrets``, arrays of (start, kind, end) ordered by start and kind.

    ``strong`` has the findings that count on their own, ``secrets`` also the linked weak ones.
    ``kind`` is a position in :data:`KINDS`. A null or empty text has no findings. Every row
    stays, repeated ones too; columns of ``docs`` named like the added ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("strong", F.concat(*(
        _matches(text, k, p) for k, p in enumerate((ASSIGN, ACCESS, HEX)))))
    # Weak candidates matter only beside an access identifier, so other texts aren't searched.
    has_access = F.exists("strong", lambda s: s["kind"] == 1)
    found = found.withColumn("_weak", F.when(has_access, F.concat(
        _matches(text, 3, BARE_KEY), _matches(text, 4, ENDPOINT))).otherwise(F.array().cast(_SPANS)))

    spans = F.array_sort(F.concat("strong", "_weak"))
    linked = F.when(F.size("_weak") > 0, _with(spans, lambda s: _linked(s, scope))).otherwise(spans)
    return found.withColumn("secrets", linked).withColumn("strong", F.array_sort("strong")).drop("_weak")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[secret]``; overlapping spans become one mark."""
    def cut(spans: Column, ends: Column) -> Column:
        """Where the text before each mark begins and ends; a span within earlier ones has no mark."""
        cuts = F.transform(spans, lambda s, i: F.struct(
            F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("from"), s["start"].alias("to")))
        return F.filter(cuts, lambda c: c["from"] <= c["to"])

    def masked_block(block: Column) -> Column:
        start = F.element_at(block, 1)["from"]
        part = F.substring(text, start + 1, F.element_at(block, -1)["to"] - start)
        return _with(part, lambda own: F.array_join(F.transform(block, lambda c: F.concat(
            F.substring(own, c["from"] - start + 1, c["to"] - c["from"]), F.lit("[secret]"))), ""))

    def masked(ends: Column) -> Column:
        marked = _with(cut(spans, ends), lambda cuts: F.array_join(F.transform(_blocks(cuts), masked_block), ""))
        return F.concat(marked, F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ends = _running(spans, F.lit(0), lambda end, span: F.greatest(end, span["end"]))
    return F.when(F.size(spans) > 0, _with(ends, masked)).otherwise(text)
