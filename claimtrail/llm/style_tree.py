"""Extract the main text of web pages using a per-site style tree (Yi, Liu and Li, 2003).

Each page is parsed once into boxes and text blocks (see `dom`), which are checkpointed. The boxes of a host's pages
are merged into one tree using aggregations that never collect those pages in one task. Pages are deduplicated by
article so that a widely copied article is not mistaken for a template. Template text repeats across pages, while
main content varies:

- A node's *presentation importance* is the entropy of its layouts across pages.
- Its *content importance* increases with the entropy of its full text across pages, and decreases with the entropy of
  each phrase's distribution over those pages. It is 1 if no text appears on two pages. Link text is not content.
- A branch's importance is the weighted mean of its parts, computed bottom-up and boosted by presentation importance.

Every node that appears on more than one page is classified, and low-importance branches and content are then removed
from each page. Verdicts are aggregated per distinct *outline* (the list of a page's nodes), since a template has few
outlines. A page's own markup is used only where entropy is inconclusive (see `landmarks`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exp,
    explode,
    inline,
    length,
    lit,
    ln,
    log1p,
    lower,
    make_valid_utf8,
    min_by,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from claimtrail.llm.batches import (
    SLICE_ROWS,
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    slice_text_batches,
)
from claimtrail.llm.dom import ARTICLE, Page, name_hash
from claimtrail.llm.frames import pack_row
from claimtrail.llm.landmarks import (
    StyleTreeLabels,
    PageOutline,
    find_article_boxes,
    find_definite_boilerplate,
)
from claimtrail.llm.ragged import lengths_to_bounds
from claimtrail.operators.joins import lookup_join
from claimtrail.session import checkpointed, run_concurrently

_PHRASE_END = re.compile(r"[.!?:|·•–—] ")
# Each distinct layout of a node scales the weight of its children, relative to its own presentation, by this factor.
_ATTENUATION = 0.9
# A branch with at least this fraction of a page's informative text is never pruned whole, whatever its importance.
_MAIN_SHARE = 0.1
_ROOT = 0

# Schema of a parsed page. For each box, `above` is its parent's index and `digest` is a hash of its own text, if any.
_BOX_SCHEMA = (
    "node long, parent long, above int, depth long, marks int, may_be_main boolean, style long, chars long, "
    "unlinked long, digest long, phrases array<long>"
)
_PARSED_PAGE_SCHEMA = f"host long, page long, boxes array<struct<{_BOX_SCHEMA}>>, blocks array<struct<box int, text string>>"

# A node with its branch's running totals. `importance` is set once `waiting`, the count of pending children, is 0.
_BRANCH_COLUMN_TYPES = {
    **dict.fromkeys(
        "host node parent depth owner pages text_pages layouts waiting".split(), "long"
    ),
    **dict.fromkeys(
        "presentation content weight worth chars informative top_child importance".split(),
        "double",
    ),
    # [informative characters, content importance] of the node with the most informative characters in the branch.
    "main": "array<double>",
}
_SUMS = ("waiting", "weight", "worth", "chars", "informative")
_MAXIMA = ("top_child", "main")
# Verdict bit flags. *Trunk* branches hold over half of a site's informative text. The *tip* is the deepest trunk
# node, and the *crown* is the subtree rooted at the tip.
_JUDGED, _TRUNK, _TIP, _DULL, _WEAK_IN_CROWN, _WEAK_BESIDE = (
    1 << bit for bit in range(6)
)


def _host_hash(url_col: str) -> Column:
    """Return a hash of the URL's host, or null if it has no host."""
    host = lower(
        regexp_extract(
            url_col, r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    return when(host != "", xxhash64(host)).alias("host")


def _iter_box_rows(page: Page, use_markup: bool) -> Iterator[tuple]:
    box_texts = [[] for _ in page.boxes]
    sizes = [0] * len(page.boxes)
    for block in page.blocks:
        box_texts[block.box.number].append(block.text)
        sizes[block.box.number] += len(block.text) - block.linked
    parents = [box.parent.number if box.parent else -1 for box in page.boxes]
    boilerplate = (
        find_definite_boilerplate(
            PageOutline(parents, [box.marks for box in page.boxes], sizes)
        )
        if use_markup
        else ()
    )
    for box, parent_index, texts, size in zip(page.boxes, parents, box_texts, sizes):
        position = box.node, box.parent and box.parent.node, parent_index, box.depth
        digest = name_hash("\n".join(texts)) if texts else None
        phrases = list(
            {name_hash(phrase) for text in texts for phrase in _PHRASE_END.split(text)}
        )
        yield *position, box.marks, box.number not in boilerplate, box.style, sum(
            map(len, texts)
        ), size, digest, phrases


def _parse_pages(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Parse pages into boxes and blocks, and checkpoint them with `host`, `page` (HTML) and `outline` hashes."""

    def parse_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches, "html"):
            parsed = [Page(html or "") for html in batch["html"].to_pylist()]
            boxes = [list(_iter_box_rows(page, use_markup)) for page in parsed]
            blocks = [
                [(block.box.number, block.text) for block in page.blocks]
                for page in parsed
            ]
            yield [batch["row"], batch["host"], batch["page"], boxes, blocks]

    html = make_valid_utf8(col("html").cast("string")).alias("html")
    passthrough = pack_row(pages, "html", "text", "n_chars")
    df = pages.select(
        passthrough, _host_hash("url"), xxhash64("html").alias("page"), html
    )
    df = map_batches(
        df,
        parse_batches,
        StructType([df.schema["row"], *StructType.fromDDL(_PARSED_PAGE_SCHEMA)]),
    )
    return checkpointed(
        df.withColumn("outline", xxhash64("boxes.node")), "parsed-pages"
    )


def _with_node_values(
    parsed: DataFrame, outlines: DataFrame, nodes: DataFrame, value_col: str
) -> DataFrame:
    """Add `value_col` from `nodes` to each page as an array in box order, using 0 for missing nodes."""
    positions = outlines.select(
        "host", "outline", posexplode("nodes").alias("place", "node")
    )
    sorted_values = sort_array(
        collect_list(struct("place", zeroifnull(value_col).alias(value_col)))
    )
    values = lookup_join(positions, nodes, ["host", "node"], "left").groupBy(
        "host", "outline"
    )
    values = checkpointed(
        values.agg(sorted_values[value_col].alias(value_col)), "outline-values"
    )
    return lookup_join(parsed, values, ["host", "outline"], "left")


def _deduplicate_articles(pages: DataFrame) -> DataFrame:
    """Return the `boxes` of one page per host and article. `pages` must have an `other_texts` count for each box.

    The deduplication key is the text digest of the box that scores highest on length and variety across the site.
    """

    def score_box(box: Column, other_texts: Column) -> Column:
        return struct(
            box["may_be_main"],
            box["unlinked"] * log1p(other_texts),
            box["digest"].alias("digest"),
        )

    article_key = array_max(zip_with("boxes", "other_texts", score_box))["digest"]
    deduped = pages.groupBy("host", article_key).agg(
        F.min("page").alias("page"), min_by("boxes", "page").alias("boxes")
    )
    return checkpointed(deduped.select("host", "page", "boxes"), "distinct-articles")


def _aggregate_nodes(articles: DataFrame) -> DataFrame:
    """Return one style tree row per `host` and `node` found on multiple pages. `owner` is its minimum page hash."""
    boxes = articles.select("host", "page", inline("boxes"))
    node_keys = ["host", "node"]
    count = col("count")
    entropy = ln(F.sum(count)) - F.sum(count * ln(count)) / F.sum(count)

    def aggregate_item_counts(items: Column, **metrics: Column) -> DataFrame:
        counts = (
            boxes.select(*node_keys, items.alias("item"))
            .dropna()
            .groupBy(*node_keys, "item")
            .count()
        )
        return counts.groupBy(*node_keys).agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )

    agg_exprs = [
        F.min("page").alias("owner"),
        F.count("*").alias("pages"),
        F.count("digest").alias("text_pages"),
    ]
    agg_exprs += [F.sum(name).alias(name) for name in ("chars", "unlinked")]
    agg_exprs.append(
        F.sum(col("chars") * col("may_be_main").cast("int")).alias("main_chars")
    )
    stats = [
        boxes.groupBy(*node_keys, "parent", "depth").agg(*agg_exprs),
        aggregate_item_counts(
            col("style"), layouts=F.count("*"), layout_entropy=entropy
        ),
        aggregate_item_counts(col("digest"), text_entropy=entropy),
        # Phrases count once per page, so a phrase on n pages has entropy H = ln n. This is the mean of exp(-H).
        aggregate_item_counts(explode("phrases"), concentration=avg(1 / count)),
    ]
    stats = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stats)
    nodes = stats.groupBy(*node_keys).agg(
        *[F.max(name).alias(name) for name in stats.columns if name not in node_keys]
    )

    def normalize(effective_pages: Column) -> Column:
        """Rescale an effective page count from [1, `text_pages`] to [0, 1]."""
        return coalesce(
            try_divide(effective_pages - 1, col("text_pages") - 1), lit(1.0)
        )

    novelty = normalize(exp("text_entropy")) * normalize(
        col("concentration") * col("text_pages")
    )
    content = F.round(zeroifnull(novelty * try_divide("unlinked", "chars")), 9).alias(
        "content"
    )
    presentation = F.round(col("layout_entropy") / ln("pages"), 9).alias("presentation")
    count_cols = "pages", "text_pages", "layouts", "chars", "main_chars"
    return nodes.filter("pages > 1").select(
        *node_keys, "parent", "depth", "owner", *count_cols, presentation, content
    )


def _initial_branch_rows(nodes: DataFrame) -> DataFrame:
    """Return each node's initial branch totals, plus one row per child that increments its parent's `waiting`."""
    informative = col("main_chars") * col("content")
    initial = {
        "waiting": lit(0),
        "weight": col("text_pages"),
        "worth": col("text_pages") * col("content"),
        "informative": informative,
        "main": array(informative, "content"),
        "top_child": lit(None),
        "importance": lit(None),
    }
    branches = nodes.select(
        *[
            initial.get(name, col(name)).cast(dtype).alias(name)
            for name, dtype in _BRANCH_COLUMN_TYPES.items()
        ]
    )
    pending_children = nodes.select(
        "host", col("parent").alias("node"), lit(1).alias("waiting")
    )
    return branches.unionByName(pending_children, allowMissingColumns=True)


def _merged(partials: DataFrame) -> DataFrame:
    """Merge each branch's row with the partial aggregates from its children into a single row."""

    def aggregate_column(name: str) -> Column:
        # Sum as decimals so the result does not depend on row order.
        return (
            F.sum(col(name).cast("decimal(38,18)")).cast(_BRANCH_COLUMN_TYPES[name])
            if name in _SUMS
            else F.max(name)
        )

    node_keys = ["host", "node"]
    branches = partials.groupBy(*node_keys).agg(
        *[
            aggregate_column(name).alias(name)
            for name in _BRANCH_COLUMN_TYPES
            if name not in node_keys
        ]
    )
    return branches.filter("owner IS NOT NULL")


def _roll_up(batch: pa.RecordBatch) -> list[list]:
    """Roll up branches with no pending children, emitting a partial aggregate row if the parent has another owner."""
    rows = sorted(batch.to_pylist(), key=lambda row: (-row["depth"], row["node"]))
    branches = {(row["host"], row["owner"], row["node"]): row for row in rows}
    for (host, owner, _), branch in branches.items():
        if branch["waiting"]:
            continue
        composite = branch["worth"] / branch["weight"] if branch["weight"] else 1.0
        attenuation = (
            1.0 if branch["top_child"] is None else _ATTENUATION ** branch["layouts"]
        )
        branch["importance"] = composite + (1 - attenuation) * branch[
            "presentation"
        ] * (1 - composite)
        # Branches that never contain text must not affect their parent's importance.
        weight = branch["pages"] if branch["chars"] else 0
        update = {
            name: branch[name] for name in ("host", "chars", "informative", "main")
        }
        update |= {
            "node": branch["parent"],
            "waiting": -1,
            "top_child": branch["informative"],
        }
        update |= {"weight": weight, "worth": weight * branch["importance"]}
        if parent := branches.get((host, owner, branch["parent"])):
            parent |= {name: parent[name] + update[name] for name in _SUMS}
            parent |= {
                name: update[name]
                for name in _MAXIMA
                if parent[name] is None or parent[name] < update[name]
            }
        elif branch["parent"] is not None:
            rows.append(update)
    return [[row.get(name) for row in rows] for name in _BRANCH_COLUMN_TYPES]


def _aggregate_branches(nodes: DataFrame) -> DataFrame:
    """Compute the totals and `importance` of every branch.

    All nodes with the same owner appear on that one page, so a single task can process them regardless of site size.
    Across owners, an aggregation merges children into their parent, which scales to any number of children. Pages are
    identified by hash, so on a site with n pages the owner is expected to change at most ln n times along any path
    from the root, regardless of depth. Each change costs one more iteration.
    """
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _BRANCH_COLUMN_TYPES.items()
    )
    pending = _initial_branch_rows(nodes)
    finished = []
    while True:
        rolled_up = checkpointed(
            map_groups(
                _merged(pending), ["host", "owner"], _roll_up, schema, SLICE_ROWS
            ),
            "branches",
        )
        finished.append(rolled_up.filter("importance IS NOT NULL"))
        pending = rolled_up.filter("importance IS NULL")
        if pending.filter("owner IS NOT NULL").isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _classify_nodes(branches: DataFrame, threshold: float) -> DataFrame:
    """Compute the `verdict` bitmask for each `host` and `node`."""
    # Thresholds are relative to the site's main content, so articles are kept even if all pages are copies of a few.
    sites = branches.filter(col("node") == _ROOT).select(
        "host",
        col("main")[1].alias("main_content"),
        col("informative").alias("site_text"),
        (_MAIN_SHARE * col("informative") / col("pages")).alias("main_text"),
    )
    baseline, importance, informative, site_text = map(
        col, ("main_content", "importance", "informative", "site_text")
    )
    in_trunk = 2 * informative > site_text
    is_minor = informative < col("main_text") * col("pages")
    conditions = {
        _TRUNK: in_trunk,
        _TIP: in_trunk & (2 * zeroifnull("top_child") <= site_text),
        _DULL: (col("content") < baseline * threshold) & (col("text_pages") > 1),
        _WEAK_IN_CROWN: is_minor & (importance < baseline * threshold),
        # Small branches outside the main content subtree must meet a stricter threshold than those inside it.
        _WEAK_BESIDE: is_minor & (importance < baseline * ((1 + threshold) / 2)),
    }
    verdict = sum(
        (when(condition, flag).otherwise(0) for flag, condition in conditions.items()),
        _JUDGED,
    ).alias("verdict")
    return checkpointed(
        lookup_join(branches, sites, ["host"]).select("host", "node", verdict),
        "node-verdicts",
    )


def _with_verdicts(parsed: DataFrame, threshold: float) -> DataFrame:
    """Add a `verdict` array with one bitmask per box to each page. It is null for pages without a host."""
    with_host = parsed.filter("host IS NOT NULL").select(
        "host", "page", "outline", "boxes"
    )
    outlines = with_host.select(
        "host", "outline", col("boxes.node").alias("nodes")
    ).distinct()
    digests = with_host.select(
        "host", inline(arrays_zip("boxes.node", "boxes.digest"))
    ).dropna()
    text_counts = digests.groupBy("host", "node").agg(
        (count_distinct("digest") - 1).alias("other_texts")
    )
    tables = outlines, text_counts.filter("other_texts > 0")
    outlines, text_counts = run_concurrently(
        parsed.sparkSession, partial(checkpointed, label="site-shapes"), tables
    )

    articles = _deduplicate_articles(
        _with_node_values(with_host, outlines, text_counts, "other_texts")
    )
    verdicts = _classify_nodes(
        _aggregate_branches(checkpointed(_aggregate_nodes(articles), "style-trees")),
        threshold,
    )
    return _with_node_values(parsed, outlines, verdicts, "verdict")


def _decode_verdicts(
    page: PageOutline, verdicts: Sequence[int], use_markup: bool
) -> StyleTreeLabels:
    def find_flagged(flags: int) -> set[int]:
        return {box for box, verdict in enumerate(verdicts) if verdict & flags}

    main_boxes = page.within(
        find_flagged(_TIP) | (page.marked(ARTICLE) if use_markup else set())
    )
    pruned = page.within(
        find_flagged(_WEAK_IN_CROWN)
        | find_flagged(_WEAK_BESIDE) - main_boxes - page.around(main_boxes)
    )
    return StyleTreeLabels(
        find_flagged(_JUDGED), pruned | find_flagged(_DULL), find_flagged(_TRUNK)
    )


def _main_text_mask(
    use_markup: bool, verdicts: pa.Array, *outline_arrays: pa.Array
) -> pa.Array:
    """Return a boolean mask per page marking the boxes that belong to the main text."""
    offsets = lengths_to_bounds(outline_arrays[0].value_lengths().to_numpy())
    mask = []
    columns = [column.flatten().to_numpy() for column in outline_arrays]
    for (start, end), page_verdicts in zip(
        pairwise(offsets), verdicts.to_numpy(zero_copy_only=False)
    ):
        page = PageOutline(*[column[start:end].tolist() for column in columns])
        labels = _decode_verdicts(
            page, [] if page_verdicts is None else page_verdicts.tolist(), use_markup
        )
        main_boxes = (
            find_article_boxes(page, labels)
            if use_markup
            else set(range(end - start)) - labels.noise
        )
        mask += [box in main_boxes for box in range(end - start)]
    return pa.ListArray.from_arrays(offsets, pa.array(mask, pa.bool_()))


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, *, use_markup: bool = True
) -> DataFrame:
    """Replace `html` in `pages` with the main `text` and its `n_chars`. Pages are grouped into sites by `url` host.

    A node is removed if its importance is below `threshold` times that of the site's main content. A node that appears
    in only one article is not part of a template and is kept. With `use_markup`, anything marked up as a menu, header,
    footer, sidebar, notice, advert, form or comment is also removed, as is anything outside the declared article.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    separated by a blank line. Scripts, styles and hidden elements are ignored.

    - Null or empty HTML yields empty text. Malformed markup is parsed best-effort, with no length or depth limit.
    - A page without a host, or whose host has no other article, is classified by its markup only.
    - Each input row yields one output row, including duplicates and rows without an id. Empty input gives empty output.
    - Other columns pass through, unless overwritten by an output column of the same name.
    """

    def compute_mask(
        verdicts: pa.Array, parents: pa.Array, marks: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        return _main_text_mask(use_markup, verdicts, parents, marks, sizes)

    mask_udf = make_arrow_udf(pages.sparkSession, compute_mask, "array<boolean>")
    classified = _with_verdicts(_parse_pages(pages, use_markup), threshold)
    classified = classified.withColumn(
        "kept", mask_udf("verdict", "boxes.above", "boxes.marks", "boxes.unlinked")
    )
    text = array_join(
        F.filter("blocks", lambda block: col("kept")[block["box"]])["text"], "\n\n"
    )
    extracted = classified.select("row", text.alias("text"))
    return extracted.select(
        "row.*", "text", length("text").cast("long").alias("n_chars")
    )
