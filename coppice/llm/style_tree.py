"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, KDD 2003).

A host's pages are merged into one tree. Nodes with the same structure and text on every page belong to the template;
nodes that vary hold content. Variation is measured by entropy, using the node's page count as the logarithm base:

- *presentation*: the entropy of the node's styles, where a style is a sequence of child elements;
- *content*: one minus the mean entropy of each phrase's distribution across pages.

These are aggregated bottom-up into a composite importance, and low-importance subtrees are pruned from each page.
Entropy cannot identify reader comments or rotating ads, or handle a host with a single page, so the result is then
refined using each page's own markup (see `markup`).

Building the tree shuffles only counts, pre-aggregated within each task, and no task holds a host's entire tree. It
therefore tolerates any skew across hosts and any number of templates per host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import map_rows
from coppice.llm.dom import Page, fingerprint, normalize_line
from coppice.llm.frames import column, join_side, stored, text_or_empty
from coppice.llm.markup import find_boilerplate_elements

# The weight of a node's descendants decays by this factor for each distinct style of the node.
ATTENUATION = 0.9
_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Numbers are normalized in phrases up to this length that contain letters, so date lines and counters compare equal.
_SHORT_PHRASE = 80
_NUMBER = re.compile("[0-9]+")
# Maximum size of the noisy-node list joined to every page of a host. Hosts with more nodes use a per-page lookup.
LISTED_NODES = 1000


def site_style_tree(
    pages: DataFrame, min_pages: int = 3, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return `parent`, `label`, `pages`, `presentation`, `content`, `importance` and `peak` per `host` and `node`.

    `peak` is the maximum importance in the node's subtree, relative to the host's maximum. A DOM position becomes a
    node if it occurs on at least `min_pages` of the host's pages, regardless of host size; text at rarer positions
    counts as page-specific content. Pages without a host are excluded.
    """
    host_pages = (
        _prepare_pages(pages, url_col, html_col)
        .filter("host IS NOT NULL")
        .select("host", "html")
    )
    observations = map_rows(
        host_pages,
        _extract_observations,
        "host string, node long, feature long, parent long, label string, times int, chars long",
    )
    features = observations.groupBy("host", "node", "feature", "parent", "label").agg(
        F.expr("sum(times) AS times"),
        F.expr("sum(times * ln(times)) AS spread"),
        F.expr("sum(chars) AS chars"),
    )
    style_filter = "FILTER (WHERE label IS NOT NULL)"
    phrase_filter = "FILTER (WHERE label IS NULL)"
    node_stats = features.groupBy("host", "node").agg(
        F.expr("max(parent) AS parent"),
        F.expr("max(label) AS label"),
        F.expr(f"sum(times) {style_filter} AS pages"),
        F.expr(f"count(*) {style_filter} AS styles"),
        F.expr(f"sum(times * ln(times)) {style_filter} AS sameness"),
        F.expr(f"sum(chars) {style_filter} AS branch_chars"),
        F.expr(f"coalesce(sum(chars) {phrase_filter}, 0) AS own_chars"),
        F.expr(
            f"sum(chars * (ln(times) - spread / times)) {phrase_filter} AS phrase_entropy"
        ),
    )
    nodes = node_stats.filter(F.col("pages") >= max(min_pages, 2)).selectExpr(
        *(
            "host",
            "node",
            "parent",
            "label",
            "pages",
            "styles",
            "branch_chars",
            "own_chars",
        ),
        "greatest(round(1 - sameness / (pages * ln(pages)), 9), 0) AS presentation",
        "greatest(round(1 - try_divide(phrase_entropy, own_chars * ln(pages)), 9), 0) AS content",
    )
    return _propagate_importance(stored(nodes))


def extract_main_text(
    pages: DataFrame,
    tree: DataFrame | None = None,
    threshold: float = 0.5,
    use_markup: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and the `text` that remains after pruning subtrees whose peak is below `threshold`.

    The text has one line per block, in page order, with entities decoded and whitespace collapsed. `tree` is built from
    `pages` by default, but may come from an earlier crawl. If `use_markup` is false, only the tree is used.

    Returns one row per input row, including duplicates and null ids. Null or empty HTML yields empty text. Malformed
    markup is repaired, and pages of any size or depth are parsed in full. Pages without a host rely on markup alone.
    """
    tree = (
        site_style_tree(pages, url_col=url_col, html_col=html_col)
        if tree is None
        else tree
    )
    noisy_nodes = stored(tree.filter(F.col("peak") < threshold).select("host", "node"))
    annotated = _with_noisy_nodes(
        _prepare_pages(pages, url_col, html_col, column(id_col).alias("page_id")),
        noisy_nodes,
    )

    def extract_texts(rows):
        for page_id, url, html, noisy_keys in rows:
            yield page_id, url, _main_text(
                _parse_page(html), frozenset(noisy_keys or ()), use_markup
            )

    schema = f"page_id {annotated.schema['page_id'].dataType.simpleString()}, url string, text string"
    return map_rows(
        annotated.select("page_id", "url", "html", "noisy"), extract_texts, schema
    )


def _prepare_pages(
    pages: DataFrame, url_col: str, html_col: str, *extra_cols
) -> DataFrame:
    url = column(url_col).cast("string")
    host = F.nullif(F.regexp_extract(F.lower(F.trim(url)), _HOST, 1), F.lit(""))
    return pages.select(
        *extra_cols,
        url.alias("url"),
        host.alias("host"),
        text_or_empty(html_col).cast("binary").alias("html"),
    )


def _parse_page(html: bytes) -> Page:
    return Page(html.decode(errors="replace"))


def _extract_observations(pages: Iterator[tuple]) -> Iterator[tuple]:
    """For each page, yield a labeled style row per element with text and an unlabeled count row per phrase."""
    for host, html in pages:
        page = _parse_page(html)
        for element in page.elements:
            if element.chars:
                style = fingerprint(repr(element.children))
                parent = element.parent and element.parent.key
                yield host, element.key, style, parent, element.label, 1, element.chars
        phrase_counts = Counter(
            (element.key, text.strip()) for line in page.lines for element, text in line
        )
        for (node, phrase), count in phrase_counts.items():
            if phrase:
                normalize_numbers = len(phrase) <= _SHORT_PHRASE and any(
                    map(str.isalpha, phrase)
                )
                feature = fingerprint(
                    _NUMBER.sub("0", phrase) if normalize_numbers else phrase
                )
                yield host, node, feature, None, None, count, count * len(phrase)


def _propagate_importance(nodes: DataFrame) -> DataFrame:
    """Propagate importance, and then its peak, from the leaves to the roots.

    Uses pointer jumping: in each iteration a node passes its accumulated value to an ancestor twice as far up as in the
    previous one, so the number of iterations is logarithmic in the tree depth.
    """
    key_cols = ["host", "node"]
    state = stored(_compute_local_importance(nodes))
    jumps = []
    while not (active := state.filter("ancestor IS NOT NULL")).isEmpty():
        jumps.append(active.select(*key_cols, "ancestor"))
        contributions = active.selectExpr(
            "host", "ancestor AS node", "share * importance AS gain"
        )
        gains = contributions.groupBy(*key_cols).agg(F.expr("sum(gain) AS gain"))
        next_ancestors = active.selectExpr(
            "host", "node AS ancestor", "ancestor AS next", "weight * share AS factor"
        )
        joined = state.join(gains, key_cols, "left").join(
            next_ancestors, ["host", "ancestor"], "left"
        )
        importance_expr = "importance + weight * coalesce(gain, 0) AS importance"
        state = stored(
            joined.selectExpr(
                *key_cols,
                "next AS ancestor",
                "share * factor AS share",
                "weight",
                importance_expr,
            )
        )

    scored_nodes = nodes.join(state.select(*key_cols, "importance"), key_cols)
    peaks = scored_nodes.selectExpr(*key_cols, "greatest(importance, content) AS peak")
    for jump in jumps:
        propagated = peaks.join(jump, key_cols, "left").selectExpr(
            "host", "explode(array(node, ancestor)) AS node", "peak"
        )
        peaks = (
            propagated.filter("node IS NOT NULL")
            .groupBy(*key_cols)
            .agg(F.expr("max(peak) AS peak"))
        )
    tree = stored(scored_nodes.join(peaks, key_cols))
    return tree.join(
        tree.filter("parent IS NULL").selectExpr("host", "peak AS highest"), "host"
    ).selectExpr(
        *("host", "node", "parent", "label", "pages", "presentation", "content"),
        "round(importance, 9) AS importance",
        "coalesce(round(try_divide(peak, highest), 9), 1) AS peak",
    )


def _compute_local_importance(nodes: DataFrame) -> DataFrame:
    """Compute each node's `importance` excluding children, and its `share` of the text in its parent (first `ancestor`).

    A subtree's scores are averaged by text length, then blended with the node's presentation score using `weight`.
    """
    children = nodes.groupBy("host", F.col("parent").alias("node")).agg(
        F.expr("sum(branch_chars) AS child_chars")
    )
    parents = nodes.selectExpr("host", "node AS parent", "branch_chars AS parent_chars")
    joined = nodes.join(children, ["host", "node"], "left").join(
        parents, ["host", "parent"], "left"
    )
    rare_chars = "(branch_chars - own_chars - coalesce(child_chars, 0))"
    weight = F.when(
        F.expr("own_chars < branch_chars"), F.pow(ATTENUATION, "styles")
    ).otherwise(1.0)
    return joined.withColumn("weight", weight).selectExpr(
        *(
            "host",
            "node",
            "parent AS ancestor",
            "branch_chars / parent_chars AS share",
            "weight",
        ),
        f"(1 - weight) * presentation + weight * (content * own_chars + {rare_chars}) / branch_chars AS importance",
    )


def _with_noisy_nodes(pages: DataFrame, noisy_nodes: DataFrame) -> DataFrame:
    """Add a `noisy` array that includes all of a page's `noisy_nodes`. Its length is bounded regardless of host size."""
    large_hosts = (
        noisy_nodes.groupBy("host")
        .count()
        .filter(F.col("count") > LISTED_NODES)
        .select("host")
    )
    by_host = (
        noisy_nodes.join(large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(F.collect_list("node").alias("noisy"))
    )
    with_host_nodes = pages.join(join_side(by_host), "host", "left")
    if large_hosts.isEmpty():
        return with_host_nodes

    def extract_keys(rows):
        for host, digest, html in rows:
            yield from (
                (host, digest, key)
                for key in {element.key for element in _parse_page(html).elements}
            )

    digest = F.unhex(F.sha2("html", 256)).alias("digest")
    large_host_pages = pages.join(join_side(large_hosts), "host", "left_semi").select(
        "host", digest, "html"
    )
    matched = map_rows(
        large_host_pages, extract_keys, "host string, digest binary, node long"
    ).join(join_side(noisy_nodes), ["host", "node"])
    by_page = matched.groupBy("host", "digest").agg(
        F.collect_set("node").alias("asked")
    )
    with_page_nodes = with_host_nodes.select("*", digest).join(
        join_side(by_page), ["host", "digest"], "left"
    )
    return with_page_nodes.withColumn("noisy", F.coalesce("noisy", "asked"))


def _main_text(page: Page, noisy_keys: Container[int], use_markup: bool) -> str:
    removed = page.branches(lambda element: element.key in noisy_keys)
    if use_markup:
        removed = find_boilerplate_elements(page, removed)
    lines = (
        normalize_line([text for element, text in line if element not in removed])
        for line in page.lines
    )
    return "\n".join(filter(None, lines))
