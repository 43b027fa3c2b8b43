"""Boilerplate detection with the site style tree of Yi, Liu and Li (KDD 2003).

Pages are merged into one tree per site, with each node keyed by its DOM path of tags and names.
An element node has one *style* per page: the sequence of its children. A text node holds text
blocks. The higher the entropy of its styles or blocks across pages, the more important a node is.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from creditloom.llm import tables
from creditloom.llm.dom import Page
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join

ROOT = 0
_TEXT, _ARTICLE_TEXT = "#text", "#article"
# The children's weight in an element's importance decays by this factor per distinct style.
_ATTENUATION = 0.9
# A subtree with at least this share of the site's varying text per page is never noise.
_CONTENT_SHARE = 0.2
_LAYOUT_TAGS = set("article center div dl main ol section table tbody td tr ul".split())
_DIGITS = re.compile(rb"[0-9]+")


@dataclass(eq=False)
class Place:
    """One page's content at a node of the site style tree."""

    node: int
    parent: "Place | None"
    label: str
    depth: int = 0
    n_chars: int = 0
    children: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)

    def features(self) -> dict[int, int]:
        """Map style or block hashes to character counts. Numbers in blocks are normalized to 0."""
        if not self.blocks:
            return {_hash(" ".join(self.children).encode()): self.n_chars}
        features = Counter()
        for block in self.blocks:
            features[_hash(_DIGITS.sub(b"0", block.encode()))] += len(block)
        return features


def extract_page_nodes(page: Page) -> tuple[list[Place], list[Place]]:
    """Return the nodes whose subtrees contain text, parents first, and each block's leaf node."""
    nodes = [Place(ROOT, None, "body")]
    sibling_counts = Counter()
    leaves = {}

    def add_child(parent: Place, label: str) -> Place:
        sibling_counts[parent, label] += 1
        parent.children.append(label)
        node_id = _hash(
            f"{parent.node}/{label}/{sibling_counts[parent, label]}".encode()
        )
        nodes.append(Place(node_id, parent, label, parent.depth + 1))
        return nodes[-1]

    # Plain paragraphs and unnamed elements inside an article are merged into their parent node.
    node_by_element = {page.elements[0]: nodes[0]}
    article_nodes = set()
    for element in page.elements[1:]:
        node = node_by_element[element.parent]
        if element.names or (element.tag in _LAYOUT_TAGS and not element.in_article):
            node = add_child(node, ".".join([element.tag, *element.names]))
        if element.is_article:
            article_nodes.add(node)
        node_by_element[element] = node

    block_leaves = []
    for element, text in page.blocks:
        node = node_by_element[element]
        if node not in leaves:
            leaves[node] = add_child(
                node, _ARTICLE_TEXT if node in article_nodes else _TEXT
            )
        leaves[node].blocks.append(text)
        leaves[node].n_chars += len(text)
        block_leaves.append(leaves[node])
    for node in reversed(nodes[1:]):
        node.parent.n_chars += node.n_chars
    return [node for node in nodes if node.n_chars], block_leaves


def pruned_blocks(page: Page, noise: Iterable[int]) -> list[str]:
    """Return the page's text blocks, excluding subtrees rooted at the ``noise`` nodes."""
    nodes, leaves = extract_page_nodes(page)
    pruned_ids = set(noise)
    for child in nodes[1:]:
        if child.parent.node in pruned_ids:
            pruned_ids.add(child.node)
    return [
        text
        for (_, text), leaf in zip(page.blocks, leaves)
        if leaf.node not in pruned_ids
    ]


def score_branches(nodes: DataFrame, threshold: float) -> DataFrame:
    """Add ``importance`` and ``is_noise`` columns to the stored nodes of all sites.

    ``variety`` is the entropy of a node's own styles or blocks, normalized to [0, 1]. An element's
    importance combines its entropy with its children's, weighted by text length. Text under paths
    too rare to appear in ``nodes`` gets full importance, as does a declared article's own text.
    """
    label, entropy = col("label"), col("variety")
    text_score = when(label == _TEXT, entropy).when(label == _ARTICLE_TEXT, 1.0)
    variation = text_score.otherwise(
        1 - col("repeated_chars").cast("double") / col("n_chars")
    )
    weight = F.pow(lit(_ATTENUATION), "n_features")
    scored = tables.settle(
        nodes.join(_repeated_chars(nodes), ["host", "node"]).select(
            *nodes.columns,
            text_score.otherwise((1 - weight) * entropy + weight * variation).alias(
                "importance"
            ),
            (variation * col("n_chars") / col("n_pages")).alias("varying_chars"),
        )
    )

    varying_chars = col("varying_chars")
    site_totals = scored.filter(col("node") == ROOT).select(
        "host", varying_chars.alias("of_site")
    )
    has_low_share = varying_chars < _CONTENT_SHARE * col("of_site")
    is_noise = (col("importance") < threshold) & has_low_share
    return lookup_join(scored, site_totals, ["host"], "inner").select(
        *nodes.columns, "importance", is_noise.alias("is_noise")
    )


def _repeated_chars(nodes: DataFrame) -> DataFrame:
    """Return ``(host, node, repeated_chars)``, the amount of repeated text in each subtree.

    Uses pointer jumping: each node adds its sum to the ancestor one level up, then two, then four,
    and so on. No task holds a whole site, and a thousand levels take ten iterations. The sums use
    decimals so that the result does not depend on aggregation order.
    """
    repeated = (1 - col("variety").cast("decimal(10,9)")) * col("n_chars")
    initial = when(col("label") == _TEXT, repeated).otherwise(0)
    sums = nodes.select(
        "host", "node", col("parent").alias("above"), initial.alias("repeated_chars")
    )
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    for _ in range(max_depth.bit_length()):
        active = sums.filter(col("above").isNotNull())
        jumps = active.select(
            "host", col("node").alias("above"), col("above").alias("next")
        )
        contributions = union_by_name(
            sums.drop("above"),
            active.select("host", col("above").alias("node"), "repeated_chars"),
            lookup_join(active, jumps, ["host", "above"], "inner").select(
                "host", "node", "next"
            ),
        )
        sums = tables.settle(
            contributions.groupBy("host", "node").agg(
                F.max("next").alias("above"),
                F.sum("repeated_chars").alias("repeated_chars"),
            )
        )
    return sums.drop("above")


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63
