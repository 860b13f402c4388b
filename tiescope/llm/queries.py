"""Reports that apply the operators to a directory of Parquet tables, with one row per document or page.

The tables are ``documents`` (``doc_id, text, lang, source``), ``pages`` (``page_id, url, html``),
``benchmark`` (``item_id, text``), ``labels`` (``doc_id, quality``) and ``embeddings`` (``vec_id,
embedding``). Where a report's exactly specified columns can be expressed in SQL, a reference query precedes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, get, lit

from tiescope.llm import (
    conversations,
    decontamination,
    languages,
    licenses,
    packing,
    quality,
    secrets,
    simhash,
    templates,
    token_counts,
    urls,
    whitening,
)
from tiescope.llm.urls import ALLOW, BLOCK, Rule

MIN_QUALITY = 0.7
END_OF_DOCUMENT_ID = 1
# Scale (steps per unit) and zero point for quantizing embeddings to integers.
GRID_SCALE, GRID_ZERO = 64, 1_000_000
# Notices whose occurrences are counted in the license report.
CORE_NOTICES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "templated"
    )


CONTAMINATION_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
),
places AS (
    SELECT row, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM places JOIN windows USING (width, phrase)
    )
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark, with a digest of the matched item IDs."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


CORE_NOTICES_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT row, unnest(range(len(words))) AS word, unnest([
        CASE WHEN words[i + 1 : i + 2] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i + 1 : i + 3] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i + 1 : i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(len(words))
    ]) AS label
    FROM docs
),
notices AS (
    SELECT row, count(*) AS n_base, min(word) AS first_word, max(word) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN notices USING (row)
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's core notice positions, all detected licenses and a restrictiveness ``score``."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    core_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*CORE_NOTICES)
    )
    return scanned.withColumn("core", core_findings).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(core)) AS n_base",
        "array_min(core.word) AS first_word",
        "array_max(core.word) AS last_word",
        "array_join(sort_array(array_distinct(core.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "restriction AS score",
        "license",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = languages.identify_languages(
        documents, languages.fit_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


URL_RULES_SQL = f"""
WITH rules (rule_host, rule_path) AS (VALUES {", ".join(f"('{rule.host}', '{rule.path}')" for rule in URL_RULES)}),
parts AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
    WHERE (host = rule_host OR suffix(host, '.' || rule_host)) AND prefix(path, rule_path)
) AS rule
FROM parts
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page using ``URL_RULES``, falling back to similarity with rule-matched URLs."""
    return urls.filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line of every document."""
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), token_counts.line_sections()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked transitively by Hamming distance <= 2."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packing_manifest(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to the output of ``pack_documents`` so readers can verify the token IDs."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document piece is packed, in 2,048-token sequences that each preserve the source mix."""
    return packing_manifest(
        packing.pack_documents(
            read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
        )
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of the three quarters that are not ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(documents, model).select(
        "doc_id", held_out, "quality_score"
    )
    return scored.toDF("doc_id", "held_out", "score").withColumn(
        "predicted", expr(f"int(score >= {MIN_QUALITY}D)")
    )


DEVIATIONS_SQL = f"""
WITH grid AS (
    SELECT vec_id, [floor({GRID_SCALE} * entry::DOUBLE)::BIGINT + {GRID_ZERO} FOR entry IN embedding] AS x
    FROM embeddings WHERE list_bool_and([coalesce(isfinite(entry), false) FOR entry IN embedding])
),
sums AS (
    SELECT place, count(*) AS n, sum(entry) AS total
    FROM (SELECT generate_subscripts(x, 1) AS place, unnest(x) AS entry FROM (SELECT DISTINCT x FROM grid))
    GROUP BY place
)
SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
FROM (SELECT vec_id, generate_subscripts(x, 1) AS place, unnest(x) AS entry FROM grid) JOIN sums USING (place)
GROUP BY vec_id, n
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each valid embedding, one component per row.

    ``deviation`` is the quantized vector's squared distance from the mean, multiplied by ``n`` squared to
    keep it exact. It is null on 64-bit overflow; ``wide_deviation`` holds the same value with up to 38 digits.
    """
    quantized = whitening.quantize("embedding", GRID_SCALE, GRID_ZERO).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    model = whitening.fit_whitening(vectors, components=16)
    components = whitening.whiten(vectors, model).selectExpr(
        "* EXCEPT (vector, whitened)", "posexplode(whitened)"
    )
    return components.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
        "wide_deviation",
    )


SECRET_RULES_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents),
searches (row, rule, kind, shortest, text, pattern) AS (
    SELECT row, 0, 'assign', 12, {_LOWER_SQL.format("text")},
           '(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)' FROM docs
    UNION ALL SELECT row, 1, 'access', 18, text, '(AKIA[A-Z0-9]+)' FROM docs
    UNION ALL SELECT row, 2, 'hex', 16, text, '([0-9a-f]+)' FROM docs
),
matches AS (
    SELECT row, rule, kind, shortest, generate_subscripts(found, 1) AS number, length(unnest(found)) AS width,
           length(unnest(regexp_extract_all(text, pattern))) AS matched,
           length(unnest(regexp_extract_all(text, '(?s:.*?)' || pattern))) AS passed
    FROM (SELECT *, regexp_extract_all(text, pattern, 1) AS found FROM searches)
),
spans AS (
    SELECT row, rule, kind, sum(passed) OVER (PARTITION BY row, rule ORDER BY number) AS stop, stop - matched AS start
    FROM matches QUALIFY width >= shortest
)
SELECT doc_id, count(*) FILTER (rule = 0) AS n_assign, count(*) FILTER (rule = 1) AS n_access,
       count(*) FILTER (rule = 2) AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rule), '')) AS base_sha256
FROM docs LEFT JOIN spans USING (row) GROUP BY row, doc_id
"""


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the rule-based matches.

    A rule's span covers its full match, so the span of an assignment includes the variable name.
    """
    scanned = secrets.scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    rule_spans_sql = f"filter(secrets, span -> span.kind <> '{secrets.RANDOM}')"
    kinds = ", ".join(
        f"'{kind}'" for kind in (*(rule.kind for rule in secrets.RULES), secrets.RANDOM)
    )
    match_sql = f"struct(span.match_start AS start, array_position(array({kinds}), span.kind) AS rank, span.end, span.kind)"
    return scanned.selectExpr(
        "doc_id", f"sort_array(transform(secrets, span -> {match_sql})) AS secrets"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind, *_ in secrets.RULES
        ),
        f"sha2({span_list_template.format(rule_spans_sql)}, 256) AS base_sha256",
        f"{span_list_template.format('secrets')} AS spans",
    )


def shared_prefixes(steps: DataFrame) -> DataFrame:
    """Return each node of the ``conversation_steps`` prefix trie, with a digest of the conversations ending there."""
    trie = conversations.prefix_trie(steps)
    with_digests = trie.nodes.join(
        conversations.ending_digests(trie.endings), "node", "left"
    )
    return with_digests.withColumn(
        "ends_sha256", expr("coalesce(ends_sha256, sha2('', 256))")
    ).drop("node", "parent")
