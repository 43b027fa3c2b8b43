"""Extract the main text of web pages by learning each site's template.

The first pass counts the features at each node across a host's pages, and ``style_tree`` scores the
branches. The second pass prunes low-importance branches from every page.

Entropy cannot distinguish an article from adverts or comments that differ on every page, and gives
no signal for single-page sites. Elements marked as boilerplate are therefore removed up front.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline_outer,
    length,
    lit,
    ln,
    lower,
    nullif,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from creditloom.llm import tables
from creditloom.llm.dom import strip_declared_boilerplate, parse
from creditloom.llm.style_tree import extract_page_nodes, pruned_blocks, score_branches
from creditloom.operators.skew import lookup_join

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_OCCURRENCES_TYPE = pa.list_(
    pa.struct(
        {
            "node": pa.int64(),
            "parent": pa.int64(),
            "depth": pa.int32(),
            "label": pa.string(),
            "feature": pa.int64(),
            "n_chars": pa.int64(),
            "is_first": pa.bool_(),
        }
    )
)
_THRESHOLD = 0.25
_MIN_PAGES = 3


def site_style_trees(
    pages: DataFrame, threshold: float = _THRESHOLD, min_pages: int = _MIN_PAGES
) -> DataFrame:
    """Build a style tree for each host from ``(url, html)`` rows.

    Returns ``(host, node, parent, label, n_pages, importance, is_noise)``. Every node that occurs
    on at least ``min_pages`` of a host's pages is scored, regardless of the host's size. Duplicate
    pages count once, and pages without a host are ignored.
    """
    return _build_style_trees(_extract_page_occurrences(pages), threshold, min_pages)


def _extract_page_occurrences(pages: DataFrame) -> DataFrame:
    """Return node occurrences as ``(host, html_hash, sightings)`` for pages that have a host."""

    @arrow_udf(from_arrow_type(_OCCURRENCES_TYPE))
    def parse_occurrences(markups: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_node_occurrences(markup.as_py()) for markup in markups],
            _OCCURRENCES_TYPE,
        )

    return (
        pages.select(_host(), tables.valid_text("html"))
        .where(col("host").isNotNull())
        .select("host", _html_hash(), parse_occurrences("html").alias("sightings"))
    )


def _build_style_trees(
    occurrences: DataFrame, threshold: float, min_pages: int
) -> DataFrame:
    node_cols = ["host", "node", "parent", "depth", "label"]
    is_text = col("label").startswith("#")
    weight = when(is_text, col("n_chars")).otherwise(col("n_showing"))
    # Entropy with the page count as log base: 0 if the node is the same on all, 1 if all differ.
    mean_log_frequency = F.sum(weight * ln("n_showing")) / F.sum(weight)
    entropy = F.round(1 - try_divide(mean_log_frequency, ln(F.sum("n_pages"))), 9)
    nodes = tables.settle(
        occurrences.select("host", "sightings")
        .distinct()
        .select("host", inline_outer("sightings"))
        .groupBy(*node_cols, "feature")
        .agg(
            count("*").alias("n_showing"),
            F.sum("n_chars").alias("n_chars"),
            count_if("is_first").alias("n_pages"),
        )
        .groupBy(node_cols)
        .agg(
            entropy.alias("variety"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_chars").alias("n_chars"),
            count("*").alias("n_features"),
        )
        .where(col("n_pages") >= max(2, min_pages))
    )
    return score_branches(nodes, threshold).select(
        "host", "node", "parent", "label", "n_pages", "importance", "is_noise"
    )


def extract_main_text(pages: DataFrame, trees: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text)`` per row, using ``trees`` or building them from ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML yields an empty string, and malformed HTML is parsed on a
    best-effort basis. Pages from unknown sites are cleaned using only their markup. Duplicate rows
    and null ids are preserved, and branches scoring exactly at the threshold are kept.
    """

    @arrow_udf("string")
    def extract_text(markups: pa.Array, noise: pa.Array) -> pa.Array:
        texts = [
            "\n".join(
                pruned_blocks(
                    strip_declared_boilerplate(parse(markup.as_py())),
                    nodes.as_py() or (),
                )
            )
            for markup, nodes in zip(markups, noise)
        ]
        return pa.array(texts, pa.string())

    occurrences = tables.settle(_extract_page_occurrences(pages))
    trees = (
        _build_style_trees(occurrences, _THRESHOLD, _MIN_PAGES)
        if trees is None
        else trees
    )
    noise = tables.settle(_noise_by_page(occurrences, trees))
    pages_with_host = pages.select("page_id", "url", _host(), tables.valid_text("html"))
    return lookup_join(
        pages_with_host.select("*", _html_hash()), noise, ["host", "html_hash"]
    ).select("page_id", "url", extract_text("html", "noise").alias("text"))


def _noise_by_page(occurrences: DataFrame, trees: DataFrame) -> DataFrame:
    """Return ``(host, html_hash, noise)``, listing the site's noise nodes found on each page.

    Pages with colliding hashes can safely share a list, since pruning an absent node is a no-op.
    """
    nodes = explode(array_distinct("sightings.node")).alias("node")
    noise = tables.settle(trees.where("is_noise").select("host", "node"))
    page_nodes = occurrences.select("host", "html_hash", nodes)
    return (
        lookup_join(page_nodes, noise, ["host", "node"], "left_semi")
        .groupBy("host", "html_hash")
        .agg(collect_set("node").alias("noise"))
    )


def _html_hash() -> Column:
    return xxhash64("html").alias("html_hash")


def _host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST, 1)), lit("")).alias("host")


def _parse_node_occurrences(markup: str) -> list[tuple]:
    page_nodes, _ = extract_page_nodes(strip_declared_boilerplate(parse(markup)))
    return [
        (
            page_node.node,
            page_node.parent and page_node.parent.node,
            page_node.depth,
            page_node.label,
            *feature,
            i == 0,
        )
        for page_node in page_nodes
        for i, feature in enumerate(page_node.features().items())
    ]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(tables.read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))
