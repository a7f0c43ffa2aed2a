"""Find credentials in documents and tell live-looking ones from copied examples.

A value that many owners hold is an example from some manual; one that a
single owner holds looks live. So values are counted over the whole corpus by
the distinct owners they occur with. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

# Kind: (pattern, group that holds the value, least length of the value).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of at least the least length: the same matches as of all runs, without listing each letter of the text.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
# Long mixes of letters and digits are reported only where they look live.
LOOSE = "opaque"
LOOSE_PATTERN = (
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{20,}", 0, 20,
)
KINDS = [*PATTERNS, LOOSE]
# A value held by this many owners or more is a copied example.
EXAMPLE_OWNERS = 5
MASK = "<secret>"


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind in order, as structs of start, kind number, end and the value's digest.

    The text between matches and the matches themselves alternate, so adding
    up their lengths gives the positions, in code points.
    """
    pattern, group, least = PATTERNS.get(kind, LOOSE_PATTERN)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint,long_enough:boolean>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            F.coalesce(F.xxhash64(x["value"]), F.lit(0)).alias("value"),
            F.coalesce(F.length(x["value"]) >= least, F.lit(False)).alias("long_enough"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["long_enough"])).otherwise(none)


def candidates(text: Column) -> Column:
    """Every span of every kind in a text; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    base = F.flatten(F.array(*[_matches(text, k) for k in PATTERNS]))

    def apart(s: Column) -> Column:
        return ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))

    return F.concat(base, F.filter(_matches(text, LOOSE), apart))


def _owner_counts(found: DataFrame) -> DataFrame:
    """For each value, how many different owners hold it; repeats shrink before they are shuffled."""
    return found.select("_value", "_owner").distinct().groupBy("_value").agg(F.count(F.lit(1)).alias("_owners"))


def _with_verdicts(rows: DataFrame, owner: str) -> DataFrame:
    """Add ``_spans``: the row's spans in text order, each with whether it looks live.

    ``rows`` has a unique ``_row`` and the ``_found`` candidates.
    """
    found = rows.select("_row", F.xxhash64(owner).alias("_owner"), F.explode("_found").alias("_span")).select(
        "*", F.col("_span.value").alias("_value")
    )
    owners = _owner_counts(found)
    judged = found.join(owners, "_value").select(
        "_row",
        F.struct(
            "_span.start", "_span.kind", "_span.end", (F.col("_owners") < EXAMPLE_OWNERS).alias("live")
        ).alias("_span"),
    )
    kept = judged.where((F.col("_span.kind") < KINDS.index(LOOSE)) | F.col("_span.live"))
    lists = kept.groupBy("_row").agg(F.array_sort(F.collect_list("_span")).alias("_spans"))
    return rows.join(lists, "_row", "left")


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def credential_spans(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", owner: str = "source"
) -> DataFrame:
    """The credentials of every document row.

    Returns the id, the number of spans of each base kind, ``base_spans`` and
    ``spans`` (``kind:start:end`` by start, joined with commas) and how many
    spans look live or are copied examples. Null and empty texts have none;
    repeated rows are listed one by one; rows without an owner share one.
    """
    # The scan of the texts happens once; what is kept of them is small.
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("_row"),
            F.col(id_col).alias("_id"),
            F.col(owner).alias("_by"),
            candidates(F.col(text)).alias("_found"),
        )
    )
    spans = F.coalesce(
        F.col("_spans"), F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    )
    base = F.filter(spans, lambda s: s["kind"] < KINDS.index(LOOSE))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return _with_verdicts(rows, "_by").select(
        F.col("_id").alias(id_col),
        *[count(k) for k in PATTERNS],
        _listing(base).alias("base_spans"),
        _listing(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(spans, lambda s: ~s["live"])).cast("long").alias("n_examples"),
    )


def mask_credentials(docs: DataFrame, text: str = "text", owner: str = "source", mask: str = MASK) -> DataFrame:
    """Replace every live-looking credential in the texts by ``mask``; copied examples stay.

    Rows and columns stay as they are otherwise. Only rows with a candidate
    are shuffled; the others stream through.
    """
    suspect = F.coalesce(F.size(candidates(F.col(text))) > 0, F.lit(False))
    names = docs.columns
    hit = cut_lineage(
        docs.where(suspect).select(
            F.monotonically_increasing_id().alias("_row"),
            F.struct(*names).alias("_doc"),
            F.col(owner).alias("_by"),
            candidates(F.col(text)).alias("_found"),
        )
    )
    whole = F.col(f"_doc.{text}")
    live = F.filter(F.coalesce(F.col("_spans"), F.array()), lambda s: s["live"])

    def cut(done: Column, s: Column) -> Column:
        # Overlapping spans leave one mask.
        before = F.substring(whole, done["at"] + 1, s["start"] - done["at"])
        text_so_far = F.when(s["start"] < done["at"], done["text"]).otherwise(
            F.concat(done["text"], before, F.lit(mask))
        )
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), text_so_far.alias("text"))

    masked = F.aggregate(
        live,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        cut,
        lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))),
    )
    changed = _with_verdicts(hit, "_by").select(
        *[masked.alias(text) if n == text else F.col(f"_doc.{n}").alias(n) for n in names]
    )
    return docs.where(~suspect).unionByName(changed)
