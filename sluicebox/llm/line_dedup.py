"""Remove boilerplate lines that appear on many distinct sites.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches merge during
aggregation, so even a very frequent line costs one small sketch per task. Exact counts are computed
only for lines whose estimate is near the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import named, fill_null
from sluicebox.llm.text import SPACES, row_key
from sluicebox.operators.bloom import split_by_keys
from sluicebox.operators.joins import salted_join
from sluicebox.storage import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    sketch_bits: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove all occurrences of lines that appear on at least ``min_sites`` distinct sites.

    Returns one row per input row: ``doc_id``, the cleaned ``text``, ``n_lines`` before cleaning and
    ``removed_lines`` (zero-based positions). Each sketch has 2 ** ``sketch_bits`` registers.

    Lines are split on line feeds and trimmed for comparison; retained lines are preserved byte for
    byte. Blank lines are always kept, and null text becomes an empty string. All null sites count
    as one site. Duplicate lines or rows within a site do not increase the site count.
    """
    key = row_key(id_column, text_column)
    text = fill_null(named(text_column), "")
    keyed_docs = docs.select(key, named(site_column).cast("string"), text).toDF(
        "key", "site", "text"
    )
    occurrences = _line_occurrences(keyed_docs)
    boilerplate = _find_boilerplate_hashes(occurrences, min_sites, sketch_bits)
    removals = materialize(
        salted_join(
            occurrences, boilerplate, ["line"], ["key", "position"], "left_semi"
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("position")).alias("removed"))
    )

    affected, unaffected = (
        df.select(key.alias("key"), text.alias("text"))
        for df in split_by_keys(docs, [id_column], removals.select("key.doc_id"))
    )
    rows = affected.join(removals, "key", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    rows = rows.select(
        "key.doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    return rows.select(
        "doc_id",
        F.array_join(
            F.transform(retained_positions, lambda pos: F.col("lines")[pos]), "\n"
        ).alias("text"),
        F.size("lines").alias("n_lines"),
        F.col("removed").alias("removed_lines"),
    )


def _line_occurrences(keyed_docs: DataFrame) -> DataFrame:
    """Return the document key, site, position and 128-bit hash of each non-blank line."""
    exploded = F.posexplode(F.split("text", "\n")).alias("position", "raw")
    lines = keyed_docs.select("key", "site", exploded)
    line_hash = F.unhex(F.md5(F.btrim("raw", F.lit(SPACES))))
    non_blank = lines.filter(F.col("raw").rlike(f"[^{SPACES}]"))
    return materialize(
        non_blank.select("key", "site", "position", line_hash.alias("line"))
    )


def _find_boilerplate_hashes(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hashes of lines that appear on at least ``min_sites`` distinct sites."""
    margin = 1 + math.ceil(
        SKETCH_MARGIN_SIGMAS * min_sites * 1.04 / math.sqrt(2**sketch_bits)
    )
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    estimates = materialize(
        occurrences.groupBy("line")
        .agg(F.hll_sketch_estimate(sketch).alias("sites"))
        .filter(F.col("sites") >= min_sites - margin)
    )
    exceeds_margin = F.col("sites") > min_sites + margin

    borderline = estimates.filter(~exceeds_margin)
    confirmed = (
        salted_join(occurrences, borderline, ["line"], ["key", "position"], "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .count()
        .filter(F.col("count") >= min_sites)
    )
    return materialize(
        estimates.filter(exceeds_margin).select("line").union(confirmed.select("line"))
    )
