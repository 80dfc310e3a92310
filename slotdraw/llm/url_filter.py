"""URL classification using explicit rules, falling back to a tree of path templates learned for each host.

The trees for all hosts are built together from aggregated counts, one branching level per iteration. Branches stay
as rows regardless of fan-out, and only their totals per purity band are collected. Uses only the DataFrame API.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotdraw.llm.texts import columns_except
from slotdraw.operators.joins import lookup_join
from slotdraw.sources.scratch import ScratchLog, materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches the variable parts of a segment: a UUID, a long hexadecimal id, or a number.
_VARIABLE_PATTERN = "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{12,}|[0-9]+"
_NODE_KEY = ("host", "template")
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Number of equal-width bands for binning the bad-label rate. Branches in the same band are tested together.
_BANDS = 1000
# The template is repeated on every row, so pools above this size are named by first member, last member and count.
_LISTED_MEMBERS = 64
# Chi-squared critical value for one degree of freedom at p = 0.05.
_CHI_SQUARE_THRESHOLD = 3.84


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _extract_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    Host and path are empty if the URL is null or has no ``://``. Ties in rule length are broken by input order.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_df = pages_df.withColumns(
        {"host": _extract_host(F.col("url")), "path": _path(F.col("url"))}
    )
    return parsed_df.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def _normalize_path_segments() -> Column:
    return F.array_remove(
        F.split(F.regexp_replace("path", _VARIABLE_PATTERN, WILDCARD), "/"), ""
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading segments shared by two paths."""
    return (
        F.array_position(
            F.array_append(F.zip_with(left, right, F.equal_null), False), False
        )
        - 1
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _merged(bands: Column) -> Column:
    """Merge adjacent bands whose bad-label rates do not differ significantly. ``bands`` must be sorted by rate."""

    def merge_band(pools: Column, band: Column) -> Column:
        last = F.get(pools, 0)
        labelled = last.labelled + band.labelled
        bad = last.bad + band.bad
        chi2_numerator = (
            last.bad * band.labelled - band.bad * last.labelled
        ) ** 2 * labelled
        is_similar = (
            chi2_numerator
            <= _CHI_SQUARE_THRESHOLD
            * bad
            * (labelled - bad)
            * last.labelled
            * band.labelled
        )
        totals = (
            (last[name] + band[name]).alias(name)
            for name in ("members", *_COUNT_COLUMNS)
        )
        merged_pool = F.struct(F.concat(last.bands, band.bands).alias("bands"), *totals)
        other_pools = F.slice(pools, 2, F.size(pools))
        return F.when(
            is_similar, F.concat(F.array(merged_pool), other_pools)
        ).otherwise(F.concat(F.array(band), pools))

    pool_schema = "struct<bands: array<bigint>, members: bigint, urls: double, labelled: double, bad: double>"
    return F.aggregate(bands, F.array().cast(f"array<{pool_schema}>"), merge_band)


def _pool_branches(branches_df: DataFrame) -> DataFrame:
    """Return each ``branch`` with its pool's counts (``child``) and name (``step``). Unlabelled branches stay separate."""
    banded_df = materialize(
        branches_df.withColumn(
            "band", F.floor(F.try_divide(F.col("bad") * _BANDS, "labelled"))
        )
    )
    totals_df = (
        banded_df.filter("band IS NOT NULL")
        .groupBy(*_NODE_KEY, "band")
        .agg(F.count("*").alias("members"), *_sum_counts())
    )
    sorted_bands = F.sort_array(
        F.collect_list(
            F.struct(F.array("band").alias("bands"), "members", *_COUNT_COLUMNS)
        )
    )
    pools_df = (
        totals_df.groupBy(*_NODE_KEY)
        .agg(_merged(sorted_bands).alias("pools"))
        .select(*_NODE_KEY, F.inline("pools"))
    )
    counts = F.struct(*_COUNT_COLUMNS).alias("child")
    lookup_df = pools_df.select(
        *_NODE_KEY,
        F.explode("bands").alias("band"),
        F.get("bands", 0).alias("pool"),
        "members",
        counts,
    )
    members_df = materialize(
        lookup_join(banded_df, lookup_df, [*_NODE_KEY, "band"], "left")
    )

    member_list = F.sort_array(
        F.collect_list(F.when(F.col("members") <= _LISTED_MEMBERS, F.col("branch")))
    )
    range_name = F.format_string(
        "{%s..%s:%s}", F.min("branch"), F.max("branch"), F.count("*")
    )
    name = F.when(
        F.size(member_list) > 0, F.format_string("{%s}", F.array_join(member_list, ","))
    ).otherwise(range_name)
    names_df = (
        members_df.filter("members > 1")
        .groupBy(*_NODE_KEY, "pool")
        .agg(name.alias("step"))
    )
    return lookup_join(members_df, names_df, [*_NODE_KEY, "pool"], "left").select(
        *_NODE_KEY,
        "branch",
        F.coalesce("child", counts).alias("child"),
        F.coalesce("step", "branch").alias("step"),
    )


@dataclass(frozen=True)
class TemplateTree:
    """A URL classifier that learns path templates for each host.

    A segment with at least ``min_urls`` URLs gets its own branch, regardless of its share of the parent; other
    segments map to the wildcard. There is no depth limit: splitting stops when a node has fewer than ``min_urls``
    URLs or no conflicting labels, and each remaining segment becomes a wildcard. A template's bad-label rate is
    smoothed towards that of the rest of its parent, using ``smoothing`` pseudo-counts. Templates with a smoothed
    rate of at least ``reject_at`` are blocked.
    """

    min_urls: int = 3
    smoothing: float = 4.0
    reject_at: float = 0.7

    def _smoothed(self, bad_count: Column, labelled_count: Column) -> Column:
        return (bad_count + self.smoothing * F.col("prior")) / (
            labelled_count + self.smoothing
        )

    def _with_segment(self, shapes_df: DataFrame) -> DataFrame:
        """Add the next ``segment``. A prefix shared by all of a node's paths is one segment of length ``stride``."""
        prefix_length = F.when(
            F.sum("urls") >= self.min_urls,
            _common_prefix_length(F.min("rest"), F.max("rest")),
        )
        strides_df = shapes_df.groupBy(*_NODE_KEY).agg(
            F.greatest(prefix_length, F.lit(1)).cast("int").alias("stride")
        )
        return lookup_join(shapes_df, strides_df, _NODE_KEY).withColumn(
            "segment", F.array_join(F.slice("rest", 1, "stride"), "/")
        )

    def _descend(self, shapes_df: DataFrame) -> DataFrame:
        """Advance each path shape to the child node selected by its remaining segments (``rest``)."""
        shapes_df = self._with_segment(shapes_df)
        segment_counts_df = shapes_df.groupBy(*_NODE_KEY, "segment").agg(*_sum_counts())
        branch = F.when(F.col("urls") >= self.min_urls, F.col("segment")).otherwise(
            WILDCARD
        )
        segments_df = materialize(segment_counts_df.withColumn("branch", branch))
        branches_df = _pool_branches(
            segments_df.groupBy(*_NODE_KEY, "branch").agg(*_sum_counts())
        )
        children_df = lookup_join(
            segments_df.drop(*_COUNT_COLUMNS), branches_df, [*_NODE_KEY, "branch"]
        )
        child, parent = F.col("child"), F.col("node")
        child_cols = {
            "template": F.concat("template", F.lit("/"), "step"),
            "prior": self._smoothed(
                parent.bad - child.bad, parent.labelled - child.labelled
            ),
            "node": child,
            "rest": F.slice("rest", F.col("stride") + 1, F.size("rest")),
        }
        next_level_df = lookup_join(
            shapes_df, children_df, [*_NODE_KEY, "segment"]
        ).withColumns(child_cols)
        return next_level_df.drop("stride", "segment", "branch", "child", "step")

    def fit(self, urls_df: DataFrame) -> DataFrame:
        """Fit on ``host``, ``path`` and ``bad``, returning the ``template`` and ``purity`` per host and path ``shape``."""
        counts_df = urls_df.groupBy(
            "host", _normalize_path_segments().alias("shape")
        ).agg(
            F.expr("double(count(*)) AS urls"),
            F.expr("double(count(bad)) AS labelled"),
            F.expr("double(count_if(bad)) AS bad"),
        )
        global_prior = F.expr("(sum(bad) + 1) / (sum(labelled) + 2)")
        shapes_df, metrics = materialize_with_metrics(counts_df, prior=global_prior)
        roots_df = shapes_df.groupBy("host").agg(F.struct(*_sum_counts()).alias("node"))
        root_cols = {
            "template": F.lit(""),
            "prior": F.lit(metrics["prior"]).cast("double"),
            "rest": F.col("shape"),
        }
        shapes_df = lookup_join(shapes_df, roots_df, ["host"]).withColumns(root_cols)
        log = ScratchLog(urls_df.sparkSession)
        has_mixed_labels = (F.col("node.bad") > 0) & (
            F.col("node.bad") < F.col("node.labelled")
        )
        can_split = (
            (F.size("rest") > 0)
            & (F.col("node.urls") >= self.min_urls)
            & has_mixed_labels
        )
        shapes_df, metrics = log.add_measured(shapes_df, left=F.count_if(can_split))
        while metrics["left"]:
            shapes_df, metrics = log.add_measured(
                self._descend(shapes_df.filter(can_split)), left=F.count_if(can_split)
            )
        template = F.concat("template", F.repeat(F.lit(f"/{WILDCARD}"), F.size("rest")))
        purity = self._smoothed(F.col("node.bad"), F.col("node.labelled"))
        return (
            log.read()
            .filter(~can_split)
            .select("host", "shape", template.alias("template"), purity.alias("purity"))
        )

    def judge(self, pages_df: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Classify pages, adding the ``apply_rules`` columns, ``template`` and ``purity`` (smoothed bad-label rate).

        ``pages_df`` must have ``url`` and the label ``bad`` (null if unknown); a matching rule overrides the label.
        If no rule matches, ``verdict`` comes from the template. With no labels at all, every URL is allowed. Null
        URLs and URLs without a host are grouped under the empty host. All rows, including duplicates, are counted
        and preserved. Input columns are kept unless replaced by an output column. ``pages_df`` is read twice.
        """
        with_rules_df = apply_rules(pages_df, rules)
        templates_df = self.fit(
            with_rules_df.select(
                "host",
                "path",
                F.coalesce(F.col("verdict") == BLOCK, "bad").alias("bad"),
            )
        )
        row = F.struct(*columns_except(with_rules_df, ["template", "purity"])).alias(
            "row"
        )
        scored_df = lookup_join(
            with_rules_df.select(
                "host", _normalize_path_segments().alias("shape"), row
            ),
            templates_df,
            ["host", "shape"],
            "left",
        )
        template_verdict = F.when(F.col("purity") >= self.reject_at, BLOCK).otherwise(
            ALLOW
        )
        return scored_df.select("row.*", "template", "purity").withColumn(
            "verdict", F.coalesce("verdict", template_verdict)
        )
