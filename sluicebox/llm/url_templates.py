"""Learn which path templates to reject for each host from labelled URLs.

The paths of a host form a tree with one level per segment. It is generalised in three steps:
numbers and long hexadecimal ids become ``{n}`` and ``{id}``, rare segments at high-cardinality
levels become ``*``, and sibling branches whose bad-label rates do not differ significantly are
merged. The leaves are the templates. Each step aggregates over distinct paths rather than whole
hosts, so even a heavily skewed host is distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import fill_null
from sluicebox.operators.joins import salted_join
from sluicebox.storage import materialize

COUNT_COLUMNS = ("urls", "labelled", "bad")
LONG_ID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}[0-9a-f-]{7,120}[0-9a-f](?![0-9a-z])"


@dataclass(frozen=True)
class TemplateTree:
    """Generalises URL paths into templates and determines which templates to reject.

    A segment with fewer than ``min_support`` URLs is rare, and a level with at least
    ``min_variety`` rare segments is variable. The tree has ``levels`` levels; the last holds the
    remainder of any deeper path. Siblings merge if they have the same majority label and lie within
    ``max_deviation`` standard errors of their pooled bad-label rate. A template's *purity* is its
    bad-label rate, smoothed towards the host's rate with a pseudocount of ``smoothing``. The host's
    rate is smoothed towards ``prior`` in the same way.
    """

    min_support: int = 3
    min_variety: int = 5
    levels: int = 12
    max_deviation: float = 2.0
    smoothing: float = 2.0
    prior: float = 0.5
    min_purity: float = 0.8

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``template``, ``purity`` and ``rejected`` to a materialized DataFrame of URLs.

        ``urls`` must have ``page_id``, ``host``, ``path`` and ``is_bad`` (null if unlabelled).
        A template with no labels is never rejected.
        """
        normalized = urls.withColumn("shape", _normalize_path(F.col("path")))
        paths = normalized.groupBy("host", "shape").agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        paths = materialize(paths.withColumn("template", F.col("shape")))
        paths = self._merge_similar_siblings(self._mask_rare_names(paths))
        verdicts = self._verdicts(paths)
        return salted_join(
            normalized, verdicts, ["host", "shape"], ["page_id", "path"]
        ).drop("shape")

    def _mask_rare_names(self, paths: DataFrame) -> DataFrame:
        segments = self._branches(paths)
        level_keys = ["host", "depth"]
        rare = _sum_counts(segments, *level_keys, "name").filter(
            F.col("urls") < self.min_support
        )
        rare = materialize(rare.filter(F.col("name") != ""))
        variable_levels = (
            rare.groupBy(level_keys).count().filter(F.col("count") >= self.min_variety)
        )
        masked = salted_join(rare, variable_levels, level_keys, ["name"], "left_semi")
        return _rename_segments(
            segments, masked.select(*level_keys, "name", F.lit("*").alias("new_name"))
        )

    def _merge_similar_siblings(self, paths: DataFrame) -> DataFrame:
        segments = self._branches(paths)
        node_keys = ["host", "depth", "parent"]
        siblings = _sum_counts(segments, *node_keys, "name").filter(
            F.col("labelled") > 0
        )
        siblings = materialize(
            siblings.withColumn("leaning", 2 * F.col("bad") > F.col("labelled"))
        )
        pools = siblings.groupBy(*node_keys, "leaning").agg(
            (F.sum("bad") / F.sum("labelled")).alias("share"),
            F.count("*").alias("members"),
            F.format_string("{%s..%s}", F.min("name"), F.max("name")).alias("new_name"),
        )
        pooled = salted_join(
            siblings, pools.filter("members > 1"), [*node_keys, "leaning"], ["name"]
        )
        expected_bad = F.col("share") * F.col("labelled")
        std_error = F.sqrt(expected_bad * (1 - F.col("share")))
        similar = pooled.filter(
            F.abs(F.col("bad") - expected_bad) <= self.max_deviation * std_error
        )
        return _rename_segments(
            segments, similar.select(*node_keys, "name", "new_name")
        )

    def _verdicts(self, paths: DataFrame) -> DataFrame:
        def smooth_rate(prior: Column) -> Column:
            return (F.col("bad") + self.smoothing * prior) / (
                F.col("labelled") + self.smoothing
            )

        hosts = _sum_counts(paths, "host").select(
            "host", smooth_rate(F.lit(self.prior)).alias("usual")
        )
        leaves = salted_join(
            _sum_counts(paths, "host", "template"), hosts, ["host"], ["template"]
        )
        purity = smooth_rate(F.col("usual"))
        rejected = (purity >= self.min_purity) & (F.col("labelled") > 0)
        leaves = leaves.withColumns({"purity": purity, "rejected": rejected}).drop(
            *COUNT_COLUMNS, "usual"
        )
        scored = salted_join(
            paths.drop(*COUNT_COLUMNS), leaves, ["host", "template"], ["shape"]
        )
        return materialize(scored)

    def _branches(self, paths: DataFrame) -> DataFrame:
        """Explode paths into one row per segment, with ``depth``, ``name`` and ``parent`` path."""
        segments = F.posexplode(F.split("template", "/", self.levels + 1)).alias(
            "depth", "name"
        )
        parent = F.call_function(
            "substring_index", F.col("template"), F.lit("/"), F.col("depth")
        )
        return paths.select("*", segments).withColumn("parent", parent).drop("template")


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(fill_null(path, ""), LONG_ID, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )


def _rename_segments(segments: DataFrame, new_names: DataFrame) -> DataFrame:
    """Rebuild the paths, applying ``new_name`` to segments that match on the other columns."""
    join_keys = [column for column in new_names.columns if column != "new_name"]
    joined = salted_join(segments, materialize(new_names), join_keys, ["shape"], "left")
    segment = F.struct("depth", F.coalesce("new_name", "name").alias("name"))
    template = F.array_join(F.sort_array(F.collect_list(segment))["name"], "/")
    return materialize(
        joined.groupBy("host", "shape", *COUNT_COLUMNS).agg(template.alias("template"))
    )
