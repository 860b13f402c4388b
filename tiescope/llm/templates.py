"""Main text extraction from web pages, using the template shared by each host's pages.

Templates are inferred from equivalence classes (Arasu and Garcia-Molina, 2003):

1. A token's occurrence vector holds its count in one representative page per article of its host. Frequent
   tokens with the same vector form an equivalence class, since one template fragment must have generated them.
2. A class is valid if its tokens appear in a consistent order and it nests properly with the other classes.
   The valid classes form the template, and the gaps between their tokens are its slots.
3. Statistics across pages classify each slot as links, a few rotating messages, or unique content.
   Each page votes for the template container holding most of its non-template text, weighted toward the headline.
4. A page's main text is the content of the slots in that container.

Each step is an aggregation or join keyed by host and token, or a map over pages. No task needs all pages
or all classes of a host: each page is joined only to its *layout*, the set of classes it contains.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from tiescope.llm.markup import HEADING_TAGS, Block, Element, Page
from tiescope.llm.texts import column_ddl, text_slices, whole_text
from tiescope.llm.urls import url_host
from tiescope.plans.lookup import lookup_join
from tiescope.plans.scratch import MaterializedTable, scratch_scope, store
from tiescope.plans.sizes import can_broadcast

# Minimum fraction of a class's pages on which it must be ordered and nested. Tolerates a few malformed pages.
_MIN_VALID_RATIO = 0.9
# Template text in an article is boilerplate if the layout's next article has at least this probability of containing it.
# The second threshold applies to text with the same markup as the article's content.
_CARRIED, _CARRIED_AS_PROSE = 0.5, 0.9
# A slot is stale (holds rotating messages) if its ratio of distinct texts, counted once per article, is below this.
_STALE_RATIO_THRESHOLD = 0.3
# Containers starting within this many characters after the headline get this weight, to outrank long comment threads.
_LEAD_CHARS, _LEAD_WEIGHT = 300, 4
# Text length is divided by this factor under elements whose name suggests boilerplate.
_SUSPECT_PENALTY_FACTOR = 8
_PAGES_PER_BATCH = 256

_OUTLINE_SCHEMA = "tokens ARRAY<BIGINT>, chars ARRAY<BIGINT>, links ARRAY<BIGINT>, boxes ARRAY<BIGINT>, headline BIGINT"
_OBSERVATION_COLUMNS = (
    "article",
    "head",
    "token",
    "text",
    "chars",
    "links",
    "main",
    "vote",
)
_SLOT_COLUMNS = ("bodies", "votes", "menus", "stale")
_LAYOUT_COLUMNS = ("members", "sizes", "articles", "repeats", *_SLOT_COLUMNS)
_INT64_LIST_TYPE = pa.list_(pa.int64())
_PAGE, _CLASS = ["host", "page"], ["host", "head"]


def infer_templates(
    pages: DataFrame, min_articles: int = 3, url: str = "url", html: str = "html"
) -> MaterializedTable:
    """Infer templates, returning one row per equivalence class, keyed by ``host`` and ``head`` (its first token).

    ``members`` lists the class's tokens in order, ``articles`` counts the articles containing it, and ``repeats``
    is true if it occurs more than once in any of them. Among the members, ``bodies`` are the article containers,
    with their vote shares in ``votes``, and ``menus`` and ``stale`` open link slots and rotating-message slots.

    A class must occur in at least ``min_articles`` distinct articles, regardless of host size. Pages with the same
    title, headline and longest paragraph are deduplicated into one article, so they alone never form a template.
    """
    with scratch_scope() as scope:
        return scope.keep(
            _infer_from_outlines(
                _build_outlines(_prepare_pages(pages, url, html)).frame, min_articles
            )
        )


def extract_main_text(
    pages: DataFrame,
    templates: MaterializedTable | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Extract each page's article as ``page_id, url, text, templated``, with blank lines between text blocks.

    Templates are inferred from ``pages`` unless provided. A page that matches no template or has a null URL
    falls back to single-page heuristics, and ``templated`` is false. Null or empty HTML yields empty text,
    and long pages are not truncated. There is one output row per input row, including duplicates, so empty
    input produces empty output. Only the ``key``, ``url`` and ``html`` columns are read. Ties between
    containers go to the first one.
    """
    prepared = _prepare_pages(
        pages, url, html, page_id=key, url_given=url
    ).withColumnRenamed("url_given", "url")
    outlines = _build_outlines(prepared)
    pages_with_layouts = _with_layouts(
        prepared, outlines.frame, templates or _infer_from_outlines(outlines.frame)
    )
    outlines.discard()
    schema = (
        f"{column_ddl(prepared, 'page_id')}, url STRING, text STRING, templated BOOLEAN"
    )
    return pages_with_layouts.mapInArrow(_extract_pages, schema)


def _prepare_pages(pages: DataFrame, url: str, html: str, **kept: str) -> DataFrame:
    """Select ``host``, ``html`` and the ``kept`` passthrough columns, and add a hash of the HTML as ``page``."""
    projected = pages.select(url_host(url), whole_text(html), *kept.values()).toDF(
        "host", "html", *kept
    )
    return projected.withColumn("page", xxhash64("html"))


def _build_outlines(pages: DataFrame) -> MaterializedTable:
    pages_with_host = pages.filter("host <> ''").select(*_PAGE, "html")
    return store(
        pages_with_host.mapInArrow(
            _parse_outline_batches,
            f"host STRING, page BIGINT, {_OUTLINE_SCHEMA}, article BIGINT",
        )
    )


def _infer_from_outlines(
    outlines: DataFrame, min_articles: int = 3
) -> MaterializedTable:
    with scratch_scope() as scope:
        representative_page = F.min(struct("page", *_PageOutline._fields)).alias(
            "version"
        )
        articles = store(
            outlines.groupBy("host", "article")
            .agg(representative_page)
            .select("host", "version.*")
        ).frame
        valid_page_counts = _candidates_by_page(
            articles, store(_equivalence_classes(articles, min_articles))
        ).mapInArrow(
            _count_valid_pages,
            "host STRING, members ARRAY<BIGINT>, articles BIGINT, repeats BOOLEAN, seen BIGINT",
        )
        class_stats = valid_page_counts.groupBy("host", "members", "articles").agg(
            expr("max(repeats) AS repeats"),
            expr(f"sum(seen) >= {_MIN_VALID_RATIO} * articles AS valid"),
        )
        classes = store(
            class_stats.filter("valid").selectExpr(
                "* EXCEPT (valid)", "members[0] AS head"
            )
        )
        observations = _with_layouts(articles, articles, classes).mapInArrow(
            _collect_slot_observations,
            ", ".join(
                ["host STRING", *(f"{name} BIGINT" for name in _OBSERVATION_COLUMNS)]
            ),
        )
        return scope.keep(
            store(classes.frame.join(_classify_slots(observations), _CLASS, "left"))
        )


def _equivalence_classes(articles: DataFrame, min_articles: int) -> DataFrame:
    """Return ``host, token, vector, support`` for frequent tokens that share an occurrence vector with another token.

    Each vector is represented by sums of page hashes, one term per occurrence. The sums are
    order-independent, which allows partial aggregation before the shuffle.
    """
    # Append the distinct tokens to each page's token list to count page support in the same pass.
    occurrences = articles.selectExpr(
        *_PAGE,
        "size(tokens) AS length",
        "posexplode(tokens || array_distinct(tokens)) AS (place, token)",
    )
    token_stats = occurrences.groupBy("host", "token").agg(
        expr("xxhash64(sum(hash(page)), sum(shiftright(page, 32))) AS vector"),
        expr("count_if(place >= length) AS support"),
    )
    frequent_tokens = store(token_stats.filter(col("support") >= min_articles))
    classes = (
        frequent_tokens.frame.groupBy("host", "vector", "support")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return lookup_join(
        frequent_tokens.frame,
        classes,
        classes.columns,
        "left_semi",
        size=frequent_tokens.size,
    )


def _candidates_by_page(
    articles: DataFrame, candidates: MaterializedTable
) -> DataFrame:
    """Collect each page's candidate ``tokens`` in document order, with their ``vectors`` and ``supports``."""
    occurrences = articles.selectExpr(*_PAGE, "posexplode(tokens) AS (place, token)")
    matched = lookup_join(
        occurrences, candidates.frame, ["host", "token"], size=candidates.size
    )
    sorted_tokens = expr(
        "sort_array(collect_list(struct(place, token, vector, support))) AS list"
    )
    tokens_by_page = matched.groupBy(_PAGE).agg(sorted_tokens)
    return tokens_by_page.selectExpr(
        "host",
        "list.token AS tokens",
        "list.vector AS vectors",
        "list.support AS supports",
    )


def _with_layouts(
    rows: DataFrame, outlines: DataFrame, classes: MaterializedTable
) -> DataFrame:
    """Add each page's ``layout`` ID and the array columns describing its classes, whose size is bounded by the page's.

    A page containing the head token of a class contains the whole class. ``rows`` is shuffled at most once.
    """
    tokens = outlines.selectExpr(*_PAGE, "explode(array_distinct(tokens)) AS head")
    heads = lookup_join(
        tokens, classes.frame.select(_CLASS), _CLASS, "left_semi", size=classes.size
    )
    heads_by_page = heads.groupBy(_PAGE).agg(
        expr("sort_array(collect_set(head)) AS heads")
    )
    page_layouts = store(heads_by_page.withColumn("layout", xxhash64("host", "heads")))
    layout_heads = page_layouts.frame.selectExpr(
        "layout", "host", "explode(heads) AS head"
    ).distinct()
    layout_classes = lookup_join(layout_heads, classes.frame, _CLASS, size=classes.size)
    array_exprs = [
        "flatten(own.members) AS members",
        "transform(own, one -> size(one.members)) AS sizes",
    ]
    array_exprs += ["own.articles", "own.repeats"]
    array_exprs += [
        f"flatten(array_compact(own.{name})) AS {name}"
        for name in _SLOT_COLUMNS
        if name in layout_classes.columns
    ]
    classes_by_layout = layout_classes.groupBy("layout").agg(
        sort_array(collect_list(struct(classes.frame.columns))).alias("own")
    )
    layouts = store(classes_by_layout.selectExpr("layout", *array_exprs))
    layout_ids = page_layouts.frame.drop("heads")
    if can_broadcast(rows.sparkSession, layouts.size):
        rows_with_layout_id = lookup_join(
            rows, layout_ids, _PAGE, "left", size=page_layouts.size
        )
        return rows_with_layout_id.join(broadcast(layouts.frame), "layout", "left")
    layouts_by_page = lookup_join(
        layout_ids, layouts.frame, "layout", size=layouts.size
    )
    return lookup_join(rows, layouts_by_page, _PAGE, "left", size=math.inf)


def _classify_slots(observations: DataFrame) -> DataFrame:
    """For each class, list the tokens that open ``bodies`` (with their ``votes``), ``menus`` and ``stale`` slots.

    Duplicates of an article count once. A slot that usually holds the bulk of an article is never stale.
    """
    deduplicated = observations.groupBy(*_CLASS, "token", "text", "article").agg(
        *(avg(name).alias(name) for name in ("chars", "links", "main", "vote"))
    )
    stale_condition = f"count(DISTINCT text) < {_STALE_RATIO_THRESHOLD} * count(text) AND avg(main) <= 0.5"
    token_stats = deduplicated.groupBy(*_CLASS, "token").agg(
        expr("avg(vote) AS votes"),
        expr("2 * sum(links) > sum(chars) AS is_menu"),
        expr(f"{stale_condition} AS is_stale"),
    )
    majority_vote_expr = (
        "sort_array(collect_list(if(votes > 0.5, struct(token, votes), NULL)))"
    )
    return token_stats.groupBy(_CLASS).agg(
        expr(f"{majority_vote_expr}.token AS bodies"),
        expr(f"{majority_vote_expr}.votes AS votes"),
        expr("collect_list(if(is_menu, token, NULL)) AS menus"),
        expr("collect_list(if(is_stale, token, NULL)) AS stale"),
    )


class _TokenPosition(NamedTuple):
    """A token's position in its class: its predecessor (``before``), whether it is ``last``, and class metadata."""

    before: int | None
    last: bool
    head: int
    articles: int
    repeats: bool = False


class _PageOutline(NamedTuple):
    """A text-free page summary: ``tokens``, plus ``chars``, ``links`` and ``boxes`` for non-boilerplate blocks."""

    tokens: list[int]
    chars: list[int]
    links: list[int]
    boxes: list[int]
    headline: int


class _Template(NamedTuple):
    places: dict[int, _TokenPosition]
    bodies: list[int]
    menus: frozenset[int]
    stale: frozenset[int]

    @classmethod
    def of(cls, layout: dict[str, list | None]) -> _Template:
        """Build a template from a layout's array columns. Null columns yield an empty template."""
        members, sizes, articles, repeats, bodies, votes, menus, stale = (
            layout.get(n) or () for n in _LAYOUT_COLUMNS
        )
        tokens = iter(members)
        classes = (
            ([next(tokens) for _ in range(size)], *metadata)
            for size, *metadata in zip(sizes, articles, repeats)
        )
        ranked_bodies = [body for _, body in sorted(zip(votes, bodies), reverse=True)]
        return cls(
            _index_token_positions(classes),
            ranked_bodies,
            frozenset(menus),
            frozenset(stale),
        )


_EMPTY_TEMPLATE = _Template({}, [], frozenset(), frozenset())


def _index_token_positions(classes: Iterable[tuple]) -> dict[int, _TokenPosition]:
    return {
        token: _TokenPosition(prev_token, token == members[-1], members[0], *metadata)
        for members, *metadata in classes
        for prev_token, token in zip([None, *members], members)
    }


def _assign_slots(
    tokens: list[int], positions: dict[int, _TokenPosition]
) -> tuple[list[int | None], bool]:
    """Return each token's slot, identified by its opening template token, and whether all classes nest properly."""
    slots, slot_stack, is_nested = [], [None], True
    for token in tokens:
        slots.append(slot_stack[-1])
        if position := positions.get(token):
            if position.before is not None:
                if slot_stack[-1] != position.before:
                    is_nested = False
                    continue
                slot_stack.pop()
            if not position.last:
                slot_stack.append(token)
    return slots, is_nested


def _iter_rows_with_templates(
    batch: pa.RecordBatch, own: Iterable[str]
) -> Iterator[tuple]:
    """Yield each page's template and the values of the columns named in ``own``. Templates are cached per layout."""
    layout_columns = batch.select(
        [name for name in _LAYOUT_COLUMNS if name in batch.schema.names]
    )
    template_cache = {}
    for i, layout_id in enumerate(batch["layout"].to_pylist()):
        if layout_id not in template_cache:
            template_cache[layout_id] = _Template.of(
                layout_columns[i : i + 1].to_pylist()[0]
            )
        yield template_cache[layout_id], *(
            _scalar_to_python(batch[name][i]) for name in own
        )


def _scalar_to_python(cell: pa.Scalar) -> str | int | list[int]:
    return (
        cell.values.to_numpy().tolist()
        if isinstance(cell, pa.ListScalar)
        else cell.as_py()
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + _PAGES_PER_BATCH]
            for start in range(0, len(batch), _PAGES_PER_BATCH)
        )


def _to_record_batch(rows: list[tuple], **column_types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(column_types)))


def _to_outline(page: Page) -> _PageOutline:
    chars, links, containers = ([0] * len(page.tokens) for _ in range(3))
    for block in page.blocks:
        if not block.element.furniture:
            penalty = _SUSPECT_PENALTY_FACTOR if block.element.suspect else 1
            chars[block.place], links[block.place] = -(-len(block.text) // penalty), -(
                -block.links // penalty
            )
            containers[block.place] = block.element.box.first
    return _PageOutline(page.tokens, chars, links, containers, page.headline_place)


def _article_dedup_key(template: _Template, outline: _PageOutline) -> int:
    """Compute an article's deduplication key from its headline and the longest text in its main container.

    Without a headline or a template, that container could just be a long notice, so all text is hashed.
    """
    tokens, chars, links, containers, headline = outline
    key_indices, weights = [
        i for i, num_chars in enumerate(chars) if num_chars
    ], _compute_box_weights(template, outline)
    if weights and (headline or template.places):
        main_container = max(weights, key=weights.get)
        content_indices = (
            i
            for i in key_indices
            if containers[i] == main_container and tokens[i] not in template.places
        )
        key_indices = [
            headline,
            max(content_indices, key=lambda i: chars[i] - links[i]),
        ]
    return hash(tuple(tokens[i] for i in key_indices))


def _parse_outline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        rows = []
        for row in batch.to_pylist():
            page = Page(row["html"])
            outline = _to_outline(page)
            title_hash = zlib.crc32(page.title.encode(errors="replace"))
            rows.append(
                (
                    row["host"],
                    row["page"],
                    *outline,
                    _article_dedup_key(_EMPTY_TEMPLATE, outline) ^ title_hash,
                )
            )
        array_types = dict.fromkeys(
            ["tokens", "chars", "links", "boxes"], _INT64_LIST_TYPE
        )
        yield _to_record_batch(
            rows,
            host=pa.string(),
            page=pa.int64(),
            **array_types,
            headline=pa.int64(),
            article=pa.int64(),
        )


def _count_valid_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages on which each class is valid, grouped by the observed token order."""
    for batch in _split_batches(batches):
        page_counts = Counter()
        for cells in zip(*batch.columns):
            host, tokens, vectors, supports = map(_scalar_to_python, cells)
            classes = dict(zip(tokens, zip(vectors, supports)))
            token_counts, valid_classes = Counter(tokens), _select_valid_classes(
                tokens, classes
            )
            page_counts.update(
                (host, tuple(members), support, token_counts[members[0]] > 1)
                for members, support in valid_classes
            )
        rows = [(*class_key, count) for class_key, count in page_counts.items()]
        stat_types = {"articles": pa.int64(), "repeats": pa.bool_(), "seen": pa.int64()}
        yield _to_record_batch(
            rows, host=pa.string(), members=_INT64_LIST_TYPE, **stat_types
        )


def _select_valid_classes(
    tokens: list[int], classes: dict[int, tuple[int, int]]
) -> list[tuple[list[int], int]]:
    """Return the classes that are consistently ordered and properly nested on this page.

    When two classes interleave, the one with higher support (then more tokens) is kept. The other is also kept if
    it splits into parts that all nest, such as a layout that fills several slots of an outer template.
    """
    tokens, occurrences = [token for token in tokens if token in classes], defaultdict(
        list
    )
    for token in tokens:
        occurrences[classes[token]].append(token)
    ordered_classes = []
    for (_, support), sequence in occurrences.items():
        members = list(dict.fromkeys(sequence))
        if sequence == members * (len(sequence) // len(members)):
            ordered_classes.append((members, support))
    if _assign_slots(tokens, _index_token_positions(ordered_classes))[1]:
        return ordered_classes
    valid_classes = []
    for candidate in sorted(
        ordered_classes, key=lambda item: (-item[1], -len(item[0]), item[0])
    ):
        if _assign_slots(tokens, _index_token_positions([*valid_classes, candidate]))[
            1
        ]:
            valid_classes.append(candidate)
            continue
        members, support = candidate
        slots, members_by_slot = dict(
            zip(tokens, _assign_slots(tokens, _index_token_positions(valid_classes))[0])
        ), defaultdict(list)
        for token in members:
            members_by_slot[slots[token]].append(token)
        split_classes = [(part, support) for part in members_by_slot.values()]
        if (
            min(map(len, members_by_slot.values())) > 1
            and _assign_slots(
                tokens, _index_token_positions(valid_classes + split_classes)
            )[1]
        ):
            valid_classes += split_classes
    return valid_classes


def _compute_box_weights(template: _Template, outline: _PageOutline) -> dict[int, int]:
    """Score containers by their non-link, non-template character count, boosting those just after the headline.

    The result is keyed by each container's first token index and omits containers with no such text.
    """
    tokens, chars, links, containers, headline = outline
    remaining_lead_chars = (
        _LEAD_CHARS if headline and tokens[headline] not in template.places else 0
    )
    char_counts = defaultdict(int)
    lead_containers = set()
    for i, (token, num_chars, link_chars, container) in enumerate(
        zip(tokens, chars, links, containers)
    ):
        if num_chars > link_chars and token not in template.places:
            char_counts[container] += num_chars - link_chars
            if i > headline and remaining_lead_chars > 0:
                lead_containers.add(container)
                remaining_lead_chars -= num_chars - link_chars
    return {
        container: count * (_LEAD_WEIGHT if container in lead_containers else 1)
        for container, count in char_counts.items()
    }


def _collect_slot_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each text block in a slot, and a 0/1 vote row for each template container with text.

    ``main`` flags the slot holding the most text within the page's highest-scoring container.
    """
    for batch in _split_batches(batches):
        rows = []
        for template, host, *fields in _iter_rows_with_templates(
            batch, ["host", *_PageOutline._fields]
        ):
            outline = _PageOutline(*fields)
            tokens, chars, links, containers, _ = outline
            article_key, weights = _article_dedup_key(
                template, outline
            ), _compute_box_weights(template, outline)
            main_container, slot_texts, chars_by_slot = (
                max(weights, key=weights.get, default=None),
                [],
                Counter(),
            )
            for slot, token, num_chars, link_chars, container in zip(
                _assign_slots(tokens, template.places)[0],
                tokens,
                chars,
                links,
                containers,
            ):
                if num_chars and slot is not None and token not in template.places:
                    slot_texts.append((slot, token, num_chars, link_chars))
                    if container == main_container:
                        chars_by_slot[slot] += num_chars - link_chars
            main_slot = max(chars_by_slot, key=chars_by_slot.get, default=None)
            observations = [
                (slot, *text_fields, int(slot == main_slot), None)
                for slot, *text_fields in slot_texts
            ]
            roles = {
                tokens[container] for container in weights
            } & template.places.keys()
            observations += [
                (role, None, 0, 0, None, int(role == tokens[main_container]))
                for role in roles
            ]
            rows += [
                (host, article_key, template.places[observation[0]].head, *observation)
                for observation in observations
            ]
        yield _to_record_batch(
            rows, host=pa.string(), **dict.fromkeys(_OBSERVATION_COLUMNS, pa.int64())
        )


def _extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in (
            input_batch[row_slice] for row_slice in text_slices(input_batch["html"])
        ):
            texts, templated = [], []
            for template, html in _iter_rows_with_templates(batch, ["html"]):
                page = Page(html)
                # Skip the first and last tokens, which are identical on every page.
                templated.append(
                    not template.places.keys().isdisjoint(page.tokens[1:-1])
                )
                texts.append(
                    _extract_article_text(
                        page, template if templated[-1] else _EMPTY_TEMPLATE
                    )
                )
            columns = [
                batch["page_id"],
                batch["url"],
                pa.array(texts, pa.string()),
                pa.array(templated, pa.bool_()),
            ]
            yield pa.record_batch(columns, ["page_id", "url", "text", "templated"])


def _extract_article_text(page: Page, template: _Template) -> str:
    """Extract the article text from a page.

    Falls back to markup heuristics if the template covers all of the text, as when a host repeats one article.
    """
    outline = _to_outline(page)
    weights = _compute_box_weights(template, outline)
    if not weights and not template.bodies:
        template = _EMPTY_TEMPLATE
        weights = _compute_box_weights(template, outline)
    body = _find_article_body(page, template, weights)
    first, last = _find_article_span(page, template, weights, body)
    blocks = [
        block
        for block in page.blocks
        if first <= block.place <= last and not block.element.furniture
    ]
    slots = _assign_slots(page.tokens, template.places)[0]
    boilerplate = _find_boilerplate_blocks(page, template, body, blocks)
    trailing_blocks = _find_trailing_list_blocks(page, template, body, blocks)

    def is_content(block: Block) -> bool:
        element = block.element
        slot = slots[block.place]
        suspect = block.element.suspect
        if block in boilerplate or block in trailing_blocks:
            return False
        # A boilerplate-like name excludes a block only if that element is in the template, or there is no template.
        if (
            suspect
            and not suspect.first <= body.first < suspect.last
            and block.place != outline.headline
        ):
            if suspect.role in template.places or not template.places:
                return False
        if element.tag == "h1" or block.place == outline.headline or element is body:
            return True
        if element.role == body.role:
            return 2 * block.links <= len(block.text)
        if element.box.role == body.role and not element.name:
            return element.tag == "p" or slot not in template.menus
        return (
            slot not in template.menus
            and slot not in template.stale
            and 2 * block.links <= len(block.text)
        )

    content_blocks = set(filter(is_content, blocks))
    # Keep a subheading shared by all articles if it is directly followed by article content.
    subheadings = {
        block
        for block in boilerplate
        if block.element.tag in HEADING_TAGS and block.place > outline.headline > 0
    }
    content_blocks |= {
        heading
        for heading, next_block in pairwise(blocks)
        if heading in subheadings and next_block in content_blocks
    }
    return "\n\n".join(block.text for block in blocks if block in content_blocks)


def _find_boilerplate_blocks(
    page: Page, template: _Template, body: Element, blocks: list[Block]
) -> set[Block]:
    """Return the blocks common to most articles with this layout. Text shared by only a few is treated as a quotation.

    Pages that share several paragraphs and either the headline or most of the text are treated as
    republished versions of one story, and that shared text is not boilerplate.
    """
    template_blocks = {
        block: position
        for block in blocks
        if (position := template.places.get(page.tokens[block.place]))
    }
    ancestor_positions = (
        template.places.get(element.role) for element in _iter_self_and_ancestors(body)
    )
    num_articles = next(
        (position.articles for position in ancestor_positions if position), 0
    )
    content_blocks = [block for block in blocks if block not in template_blocks]
    content_roles = {block.element.role for block in content_blocks}
    boilerplate = {
        block
        for block, position in template_blocks.items()
        if (position.articles + 1) / (num_articles + 2)
        >= (_CARRIED_AS_PROSE if block.element.role in content_roles else _CARRIED)
    }
    prose_blocks = (
        block
        for block in template_blocks
        if block.element.role in content_roles or not block.element.name
    )
    shared_content = {block for block in prose_blocks if block.element.box is body} | (
        template_blocks.keys() & page.headlines
    )
    num_paragraphs = sum(
        block.element.tag not in HEADING_TAGS for block in shared_content
    )
    same_headline = page.headlines and shared_content.issuperset(page.headlines)
    is_republished = num_paragraphs > 1 and (
        same_headline
        or _non_link_text_length(shared_content) > _non_link_text_length(content_blocks)
    )
    return boilerplate - shared_content if is_republished else boilerplate


def _find_trailing_list_blocks(
    page: Page, template: _Template, body: Element, blocks: list[Block]
) -> set[Block]:
    """Return the blocks of a repeating class that follow the body text under a fixed caption, such as reader comments."""
    tail = []
    for block in reversed(blocks):
        if (
            block.element.box.role == body.role
            and page.tokens[block.place] not in template.places
        ):
            break
        tail.append(block)
    repeating_elements = set()
    for element in page.elements if tail else ():
        position = template.places.get(element.role)
        if element.first > body.first and (
            element.parent in repeating_elements or (position and position.repeats)
        ):
            repeating_elements.add(element)
    trailing_blocks, caption = set(), None
    for block in reversed(tail):
        if block.is_anchored:
            caption = None
        elif caption and block.element in repeating_elements:
            trailing_blocks |= {caption, block}
        elif page.tokens[block.place] in template.places:
            caption = block
    return trailing_blocks


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _non_link_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) - block.links for block in blocks)


def _find_article_body(
    page: Page, template: _Template, weights: dict[int, int]
) -> Element:
    """Return the highest-scoring of the template's article containers, or of all containers if the page has none."""
    roles = {element.role for element in page.elements if not element.furniture}
    body_role = next((role for role in template.bodies if role in roles), None)
    candidates = [
        element for element in page.elements if body_role in (None, element.role)
    ]
    article_containers = [
        container
        for container in candidates
        if container.article and container.first in weights
    ]
    return max(
        article_containers or candidates,
        key=lambda container: weights.get(container.first, 0),
    )


def _find_article_span(
    page: Page, template: _Template, weights: dict[int, int], body: Element
) -> tuple[int, int]:
    """Return the article's first and last token index. The span may extend beyond the body container.

    It covers an enclosing ``article`` element, or otherwise the body's siblings with the same role. It
    starts at the headline if the headline precedes the body in an enclosing container.
    """
    headlines = [
        block
        for block in page.headlines
        if page.tokens[block.place] not in template.places
    ]
    parts = [body]
    if body.article and body.article.tag == "article":
        parts = [body.article]
    elif not _is_page_region(page, body) and not any(
        body.first < block.place < body.last for block in headlines
    ):
        siblings = (
            element
            for element in page.elements
            if element.parent is body.parent and element.role == body.role
        )
        parts += [sibling for sibling in siblings if sibling.first in weights]
    first = min(part.first for part in parts)
    last = max(part.last for part in parts)
    headline_indices = [block.place for block in headlines if block.place < last]
    return min(first, headline_indices[-1]) if headline_indices else first, last


def _is_page_region(page: Page, container: Element) -> bool:
    """Check for an unnamed table cell or top-level ``div`` with child elements, whose siblings are the rest of the page."""
    is_layout_element = container.tag == "td" or (
        container.tag == "div" and container.parent.parent is None
    )
    return (
        is_layout_element
        and not container.name
        and any(element.parent is container for element in page.elements)
    )
