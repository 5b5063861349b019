"""Detect the licences of files in a directory tree, using only Spark SQL.

Candidate passages from each file are compared with licence templates by the cosine similarity of
their sparse TF-IDF vectors of unigrams and bigrams. A file with no match inherits the licence of
the nearest enclosing folder that has a licence file, resolved by a join on folder paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    length,
    lit,
    log,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ticksieve.llm.documents import DOCUMENT_KEY, document_key_columns, sanitize_text
from ticksieve.llm.license_templates import TEMPLATES
from ticksieve.llm.scratch import Materializer, materialize, workspace
from ticksieve.operators.joins import Lookup

# The templates are broadcast. This limit fits the full texts of several hundred licences.
MAX_TEMPLATE_BYTES = 8 * 2**20
UNKNOWN = "unknown"

_LICENSE_FILE_PATTERN = r"(?i)(^|[/\\])(un)?(licen[sc]e|copying)([._-][^/\\]*)?$"
_SOURCE_FILE_PATTERN = (
    r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|kt|php|py|rb|rs|scala|sh|ts|xml|ya?ml)$"
)
# Number of leading paragraphs expected to contain a licence file's title.
_OPENING_PARAGRAPHS = 3
_NEGATION_PATTERN = r"(?i)(\bnot|n't|\bnever|\bno longer)\s+(licen[sc]ed|released|distributed)\s+under\b"
_COMMENT_OR_BLANK_PATTERN = r"^\s*(#|//|/\*|\*|--|;|%|<!--|$)"
# Prevents rounding error from pushing an upper bound below the actual cosine similarity.
_COSINE_TOLERANCE = 1e-6
# The columns that determine a file's own (non-inherited) licence.
_TEXT_KEY = ["text_hash", "is_license_file"]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``basis`` and ``license_folder``. The
    basis is ``own``, ``inherited`` or, for a null licence, ``none``. The passages compared are a
    file's header comment, paragraphs and lines, at any position in a text of any length, excluding
    negations such as "not licensed under". For a file named like LICENSE or COPYING, the full text
    and opening paragraphs take priority, since the rest may quote other licences. If nothing in
    such a file matches, its licence is ``unknown``, which its folder inherits.

    The highest-scoring passage is used, with ties broken by licence name. The same rule applies to
    multiple licence files in one folder. ``templates`` are (licence, text) pairs. Term weights are
    computed from them alone, so a file's own licence doesn't depend on other files. A null or empty
    text matches nothing, a row with a null path inherits nothing, and empty input gives an empty
    result.
    """
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_BYTES} bytes")
    spark = files.sparkSession
    with workspace(spark, "licenses") as keep:
        template_terms = keep(_vectorize_templates(spark, templates))
        candidates = keep(_add_candidate_passages(files, template_terms, min_cosine))
        matches = _match_licenses(candidates, template_terms, min_cosine)
        own_license = coalesce("license", when(col("is_license_file"), UNKNOWN))
        with_matches = Lookup(matches, _TEXT_KEY).join(
            candidates.drop("passages"), "left"
        )
        file_licenses = keep(with_matches.withColumn("license", own_license))
        with_folder_licenses = Lookup(
            _resolve_folder_licenses(file_licenses, keep), ["folder"]
        ).join(file_licenses, "left")
        has_own_license = col("license").isNotNull()
        result = with_folder_licenses.select(
            "doc_id",
            "path",
            coalesce("license", "folder_license").alias("license"),
            coalesce("cosine", "folder_cosine").alias("cosine"),
            when(has_own_license, "own")
            .when(col("folder_license").isNotNull(), "inherited")
            .otherwise("none")
            .alias("basis"),
            when(~has_own_license, col("license_folder")).alias("license_folder"),
        )
        return materialize(result, "licenses")


def _terms_sql(text_sql: str) -> str:
    """Build a SQL expression for the word unigrams and bigrams of ``text_sql``."""
    words = f"regexp_extract_all(lower({text_sql}), r'[\\p{{L}}\\p{{N}}]+', 0)"
    bigrams = "transform(slice(words, 2, size(words)), (word, at) -> concat(words[at], ' ', word))"
    return f"transform(array({words}), words -> concat(words, {bigrams}))[0]"


def _term_in_sql(terms: DataFrame) -> str:
    """Build a SQL predicate testing whether ``term`` is in ``terms``, which never need escaping."""
    distinct_terms = (row.term for row in terms.select("term").distinct().collect())
    return "term IN ('" + "', '".join(distinct_terms) + "')"


def _select_prefilter_terms(template_terms: DataFrame, min_cosine: float) -> DataFrame:
    """Select terms such that a text needs at least one for any passage to reach ``min_cosine``.

    Cosine similarity is at most the norm of the template's unit vector restricted to the terms it
    shares with the passage. Each template therefore contributes its longest terms until the norm
    of the remaining ones falls below the threshold.
    """
    term_length_window = Window.partitionBy("template").orderBy(length("term"), "term")
    cumulative_norm = sqrt(F.sum(col("unit") ** 2).over(term_length_window))
    return template_terms.withColumn("reach", cumulative_norm).where(
        col("reach") >= min_cosine - _COSINE_TOLERANCE
    )


def _cosine_bound_filter_sql(
    passage_sql: str, in_vocabulary_sql: str, min_cosine: float
) -> str:
    """Build a SQL predicate testing whether a passage's cosine upper bound reaches ``min_cosine``.

    The bound is the largest share of the passage's norm that template terms can account for. No
    template term has a higher IDF than an out-of-vocabulary term, and their combined weight is
    highest when they occur equally often.
    """
    n_distinct = "size(array_distinct(known))"
    max_squared_norm = (
        f"{n_distinct} * pow(1 + ln(try_divide(size(known), {n_distinct})), 2)"
    )
    squared_bound = f"try_divide({max_squared_norm}, {max_squared_norm} + size(array_distinct(terms)) - {n_distinct})"
    meets_threshold = (
        f"known -> sqrt({squared_bound}) >= {min_cosine - _COSINE_TOLERANCE}D"
    )
    terms_predicate = f"terms -> exists(array(filter(terms, term -> {in_vocabulary_sql})), {meets_threshold})"
    return f"exists(array({_terms_sql(passage_sql)}), {terms_predicate})"


def _add_candidate_passages(
    files: DataFrame, template_terms: DataFrame, min_cosine: float
) -> DataFrame:
    """Add each file's candidate passages, pruned by two cosine bounds with no false negatives."""
    is_prefilter_term = _term_in_sql(
        _select_prefilter_terms(template_terms, min_cosine)
    )
    may_match = _cosine_bound_filter_sql(
        "part.passage", _term_in_sql(template_terms), min_cosine
    )

    def add_rank(passages: Column, rank: int) -> Column:
        return transform(
            passages,
            lambda passage: struct(passage.alias("passage"), lit(rank).alias("rank")),
        )

    path = col("path").cast("string")
    text = col("text")
    path_parts = F.filter(split(path, r"[/\\]"), lambda part: ~part.isin("", "."))
    folder = array_join(
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))), "/"
    )
    is_license_file = path.rlike(_LICENSE_FILE_PATTERN) & ~path.rlike(
        _SOURCE_FILE_PATTERN
    )
    normalized = files.select(
        *document_key_columns(),
        path.alias("path"),
        folder.alias("folder"),
        coalesce(is_license_file, lit(False)).alias("is_license_file"),
        sanitize_text().alias("text"),
    )
    lines = split(text, "\n")
    is_comment_or_blank = transform(
        lines, lambda line: line.rlike(_COMMENT_OR_BLANK_PATTERN)
    )
    first_code_line = array_position(
        array_append(is_comment_or_blank, False), False
    ).cast("int")
    header = array_join(F.slice(lines, 1, first_code_line - 1), "\n")
    paragraphs = split(text, r"\n\s*\n")
    regular_passages = array_distinct(concat(array(header), paragraphs, lines))
    text_and_opening = concat(array(text), F.slice(paragraphs, 1, _OPENING_PARAGRAPHS))
    has_prefilter_term = expr(
        f"exists({_terms_sql('text')}, term -> {is_prefilter_term})"
    )
    priority_passages = when(
        col("is_license_file"), add_rank(text_and_opening, 0)
    ).otherwise(array())
    prefiltered = normalized.withColumn(
        "parts",
        when(
            has_prefilter_term, concat(priority_passages, add_rank(regular_passages, 1))
        ),
    )
    candidates = expr(f"filter(parts, part -> {may_match})")
    passages = F.filter(
        candidates, lambda part: ~part["passage"].rlike(_NEGATION_PATTERN)
    )
    return prefiltered.select(
        *DOCUMENT_KEY, "path", "folder", "is_license_file", passages.alias("passages")
    )


def _compute_term_frequencies(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``term`` and sublinear ``tf`` for the unigrams and bigrams of each ``passage``."""
    terms = passages.select(*keys, explode(expr(_terms_sql("passage"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _vectorize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's unit TF-IDF vector, one row per ``term``, with ``idf`` over licences."""
    names, texts = ([template[i] for template in templates] for i in (0, 1))
    templates_df = spark.range(len(templates), numPartitions=1).select(
        col("id").alias("template"),
        lit(names).cast("array<string>")[col("id")].alias("license"),
        lit(texts).cast("array<string>")[col("id")].alias("passage"),
    )
    license_count = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    return (
        _compute_term_frequencies(templates_df, ["template", "license"])
        .withColumn("idf", log(1 + len(set(names)) / license_count))
        .withColumn(
            "unit", weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
        )
        .withColumn("rarest_idf", log(lit(1.0 + len(set(names)))))
    )


def _match_licenses(
    candidates: DataFrame, template_terms: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the ``license`` and ``cosine`` of each text's best passage that meets ``min_cosine``."""
    occurrences = candidates.select(*_TEXT_KEY, inline("passages"))
    occurrences = occurrences.withColumn("passage_id", xxhash64("passage"))
    # Deduplicate passages so that a notice shared by many files is scored only once.
    passages = (
        occurrences.select("passage_id", "passage").distinct().repartition("passage_id")
    )
    inverted_index = template_terms.groupBy("term").agg(
        first("idf").alias("idf"),
        collect_list(struct("template", "license", "unit")).alias("templates"),
    )
    # An out-of-vocabulary term gets the IDF of a term that occurs in exactly one licence.
    default_idf = template_terms.agg(F.max("rarest_idf")).first()[0]
    weight = col("tf") * coalesce("idf", lit(default_idf))
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("passage_id")))
    scores = (
        _compute_term_frequencies(passages, ["passage_id"])
        .join(broadcast(inverted_index), "term", "left")
        .select("passage_id", (weight / norm).alias("share"), "templates")
        .select("passage_id", "share", inline("templates"))
        .groupBy("passage_id", "template", "license")
        .agg(F.round(F.sum(col("share") * col("unit")), 9).alias("cosine"))
        .where(col("cosine") >= min_cosine)
    )
    matches = Lookup(_best(scores, ["passage_id"]), ["passage_id"]).join(
        occurrences.drop("passage")
    )
    return _best(matches, _TEXT_KEY, "rank")


def _best(matches: DataFrame, keys: list[str], *priority_columns: str) -> DataFrame:
    distance = 1 - coalesce("cosine", lit(0.0))
    best_match = F.min(struct(*priority_columns, distance, "license", "cosine")).alias(
        "best"
    )
    return (
        matches.groupBy(*keys)
        .agg(best_match)
        .select(*keys, "best.license", "best.cosine")
    )


def _resolve_folder_licenses(files: DataFrame, keep: Materializer) -> DataFrame:
    """Resolve each file folder's licence from the nearest licence file in it or an ancestor."""
    declared_licenses = _best(files.where("is_license_file"), ["folder"])
    path_parts = split("folder", "/")
    ancestors = (
        files.select("folder")
        .where("folder IS NOT NULL")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(path_parts))))
        .withColumn(
            "license_folder", array_join(F.slice(path_parts, 1, col("depth")), "/")
        )
    )
    license_lookup = Lookup(
        declared_licenses.withColumnRenamed("folder", "license_folder"),
        ["license_folder"],
    )
    nearest = F.max(struct("depth", "license_folder", "license", "cosine")).alias(
        "nearest"
    )
    return (
        license_lookup.join(keep(ancestors))
        .groupBy("folder")
        .agg(nearest)
        .select(
            "folder",
            "nearest.license_folder",
            col("nearest.license").alias("folder_license"),
            col("nearest.cosine").alias("folder_cosine"),
        )
    )
