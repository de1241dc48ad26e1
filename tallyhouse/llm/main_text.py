"""Extract the main text of web pages, using wrappers inferred from all pages of their host.

Hosts are skewed: one may hold a third of all pages, so pages are never grouped by host. Each task
pre-aggregates its pages by shape, and a tree aggregation generalises the shapes into one wrapper
per host and layout. Most hosts need only their common layout; see `layouts` for the others.
"""

from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.article import extract_article_text
from tallyhouse.llm.batches import Rows, map_rows
from tallyhouse.llm.corpus import valid_utf8_text, text_or_empty, workspace
from tallyhouse.llm.html_tokens import tokenize
from tallyhouse.llm.layouts import COMMON, PageLayouts, named_labels
from tallyhouse.llm.wrappers import Node, annotate, digest, finalise_wrapper, generalise
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import Scratch, stage

_PARTIAL_WRAPPER_SCHEMA = "host string, layout string, shape bigint, wrapper string"
_BRANCHES_PER_HOST = (4096, 64, 1)
_MAX_SHAPES_IN_MEMORY = 2000
# Maximum number of named labels in a host's common wrapper. The rest each get a separate wrapper.
_MAX_COMMON_LABELS = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return host, layout and wrapper (JSON) for `pages` (url, html), regardless of partitioning."""
    with workspace(pages.sparkSession) as scratch:
        return _build_wrappers(pages, scratch.stage(_extract_labels(pages)), scratch)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return page_id, url and the article text, one line per block, for each row of `pages`.

    Each page is matched to its host's wrappers. The article is the element whose slots hold the
    most varying text across the host, excluding boilerplate elements, link-only lists and the
    site's template text. By default, `wrappers` are inferred from `pages`.

    A null html produces an empty string. Pages without a host share one wrapper, and a page from an
    unknown host is processed without one. Duplicate rows and null ids are preserved, duplicating a
    page does not turn its content into template text, and other columns are ignored.
    """

    def extract_articles(rows: Rows) -> Rows:
        parse_wrapper = lru_cache(256)(_parse_wrapper_with_labels)
        for page_id, url, html, rare_json_by_layout, common_json in rows:
            serialised = (
                {COMMON: common_json, **dict(rare_json_by_layout or ())}
                if common_json
                else {}
            )
            parsed_wrappers = {
                layout: parse_wrapper(wrapper) for layout, wrapper in serialised.items()
            }
            tokens = list(tokenize(html))
            unique_labels = named_labels(tokens) if parsed_wrappers else set()
            for _, wrapper_labels in parsed_wrappers.values():
                unique_labels -= wrapper_labels
            page = PageLayouts(tokens, unique_labels, parsed_wrappers.keys() - {COMMON})
            for layout in page.expressions.keys() & parsed_wrappers.keys():
                annotate(page.expressions[layout], parsed_wrappers[layout][0])
            yield page_id, url, extract_article_text(page.rejoined())

    with workspace(pages.sparkSession) as scratch:
        labels = scratch.stage(_extract_labels(pages))
        wrappers = (
            _build_wrappers(pages, labels, scratch) if wrappers is None else wrappers
        )
        is_common = F.col("layout") == COMMON
        join_keys = {"host": "host", "layout": "label"}
        wrappers_by_layout = F.map_from_entries(
            F.collect_list(F.struct("label", "wrapper"))
        )
        rare_wrappers = stage(
            lookup(
                labels,
                _broadcast_strings_if_small(wrappers.filter(~is_common)),
                join_keys,
                "inner",
            )
            .groupBy("host", "page")
            .agg(wrappers_by_layout.alias("further"))
        )
    projected = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        valid_utf8_text("html"),
    )
    with_rare_wrappers = lookup(
        projected,
        _broadcast_strings_if_small(rare_wrappers),
        {"host": _url_host(), "page": _page_hash()},
    )
    common_wrappers = _broadcast_strings_if_small(
        wrappers.filter(is_common).select("host", "wrapper")
    )
    schema = "page_id bigint, url string, text string"
    return map_rows(
        lookup(with_rare_wrappers, common_wrappers, {"host": _url_host()}),
        extract_articles,
        schema,
    )


def _extract_labels(pages: DataFrame) -> DataFrame:
    """Return one (host, page, label) row per named label. Duplicate pages count once."""

    def list_page_labels(rows: Rows) -> Rows:
        return (
            (host, page, list(named_labels(tokenize(html))))
            for host, html, page in rows
        )

    keyed = pages.select(_url_host(), valid_utf8_text("html")).withColumn(
        "page", _page_hash()
    )
    page_labels = map_rows(
        keyed, list_page_labels, "host string, page bigint, labels array<string>"
    )
    return page_labels.select(
        "host", "page", F.explode("labels").alias("label")
    ).distinct()


def _find_uncommon_labels(labels: DataFrame, scratch: Scratch) -> DataFrame:
    """Return host, page and the labels excluded from the common wrapper: `own` (unique) and `rare`."""
    n = F.col("n")
    counts = scratch.stage(labels.groupBy("host", "label").agg(F.count("*").alias("n")))
    shared_by_host = counts.filter(n > 1).groupBy("host")
    host_stats = shared_by_host.agg(F.count("*").alias("names"), F.sum(n).alias("uses"))
    high_cardinality_hosts = scratch.stage(
        host_stats.filter(F.col("names") > _MAX_COMMON_LABELS)
    )
    label_stats = lookup(
        counts, _broadcast_strings_if_small(high_cardinality_hosts), "host"
    )
    uncommon_labels = label_stats.filter(
        (n == 1) | (n * _MAX_COMMON_LABELS < F.col("uses"))
    )
    return (
        lookup(
            labels,
            _broadcast_strings_if_small(uncommon_labels),
            ["host", "label"],
            "inner",
        )
        .groupBy("host", "page")
        .agg(
            F.collect_list(F.when(n == 1, F.col("label"))).alias("own"),
            F.collect_list(F.when(n > 1, F.col("label"))).alias("rare"),
        )
    )


def _build_wrappers(pages: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    def merge_by_shape(rows: Rows) -> Rows:
        shapes = {}
        for host, html, unique_labels, rare_labels in rows:
            page = PageLayouts(
                tokenize(html), set(unique_labels or ()), set(rare_labels or ())
            )
            for layout, expression in page.expressions.items():
                for node in expression.walk():
                    node.texts = None
                key = host, layout, digest(str(expression))
                shapes[key] = (
                    generalise([shapes[key], expression])
                    if key in shapes
                    else expression
                )
            if len(shapes) >= _MAX_SHAPES_IN_MEMORY:
                yield from ((*key, shapes.pop(key).to_json()) for key in list(shapes))
        yield from ((*key, shape.to_json()) for key, shape in shapes.items())

    def merge_by_branch(rows: Rows, is_last: bool) -> Rows:
        for key, partials in groupby(rows, itemgetter(0, 1, 4)):
            wrapper = generalise(
                generalise(Node.from_json(row[3]) for row in shape_rows)
                for _, shape_rows in groupby(partials, itemgetter(2))
            )
            yield *key, (finalise_wrapper(wrapper) if is_last else wrapper).to_json()

    uncommon_labels = _broadcast_strings_if_small(
        scratch.stage(_find_uncommon_labels(labels, scratch))
    )
    projected = pages.select(_url_host(), valid_utf8_text("html"))
    with_labels = lookup(
        projected, uncommon_labels, {"host": "host", "page": _page_hash()}
    )
    merged = map_rows(with_labels, merge_by_shape, _PARTIAL_WRAPPER_SCHEMA)
    for n_branches in _BRANCHES_PER_HOST:
        with_branch = merged.withColumn("branch", F.col("shape") % n_branches)
        partitioned = with_branch.repartition("host", "layout", "branch")
        sorted_partials = partitioned.sortWithinPartitions(
            "host", "layout", "branch", "shape"
        )
        merged = map_rows(
            sorted_partials,
            partial(merge_by_branch, is_last=n_branches == 1),
            _PARTIAL_WRAPPER_SCHEMA,
        )
    return stage(merged.drop("shape"))


def _parse_wrapper_with_labels(text: str) -> tuple[Node, set[str]]:
    wrapper = Node.from_json(text)
    return wrapper, {node.label for node in wrapper.walk()}


def _broadcast_strings_if_small(table: DataFrame) -> DataFrame:
    """Apply `broadcast_if_small` to a table of strings and string collections."""
    return broadcast_if_small(table, F.octet_length(F.to_json(F.struct("*"))))


def _page_hash() -> Column:
    return F.xxhash64("html")


def _url_host() -> Column:
    host_pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(F.regexp_extract(text_or_empty("url"), host_pattern, 1)).alias(
        "host"
    )
