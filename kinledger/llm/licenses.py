"""Licence detection by sparse TF-IDF cosine similarity, with inheritance from the nearest ancestor directory.

Candidate passages are sentences, lines, paragraphs and multi-paragraph spans from anywhere in a file, plus the full
text of licence files. Their unigrams and bigrams are joined to those of the templates, so dot products only involve
shared terms. IDF is computed over licences, which emphasises distinguishing terms and makes a file's match
independent of the corpus. A passage is pruned only when its similarity upper bound is below the threshold. Only
paths and files that may contain a notice are shuffled, and ancestors are looked up once per directory.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    from_json,
    inline,
    lag,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    zip_with,
)

from kinledger.llm.expressions import let, sanitise_text
from kinledger.llm.license_templates import PROPRIETARY, TEMPLATES
from kinledger.operators.frames import (
    with_columns_evaluated_once,
    create_literal_df,
    broadcast_if_small,
)
from kinledger.operators.keyed import join_lookup
from kinledger.sources.storage import materialize

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?$"
)
# A line that is blank or contains only comment markers.
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#*/;-]*+\n"
_SENTENCE_END_PATTERN = r"\n|[.!?] ++(?=[A-Z])"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Detect each file's licence by matching against ``templates``, a sequence of (licence, text) pairs.

    Returns one row per input row with ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and
    ``declared_in`` (the declaring file's path). The origin is ``header`` or ``license_file`` for a direct match,
    otherwise ``inherited`` from the nearest enclosing directory with a recognised licence file. If neither applies,
    the licence columns are null.

    A licence grant takes precedence over "all rights reserved", then longer and more similar matches are preferred,
    with ties broken by name and path. Paths are split on ``/`` and should start with the repository. Files with null
    or empty text can only inherit, and files with a null path never do. Ids pass through unchanged, and duplicate
    rows get identical results.
    """
    docs = files.select(
        col(id_column).alias("doc_id"),
        col(path_column).alias("path"),
        sanitise_text(text_column).alias("text"),
    )
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = create_literal_df(
        files.sparkSession, template_rows, "template int, license string, text string"
    )
    (max_words,) = templates_df.agg(F.max(F.size(_extract_words(col("text"))))).first()
    postings = _build_inverted_index(templates_df, len(dict(templates)))
    may_match = _may_match(postings, min_similarity)
    candidate_text = when(may_match, col("text")).alias("text")
    scanned = materialize(
        docs.select(
            "doc_id", "path", monotonically_increasing_id().alias("row"), candidate_text
        )
    )

    candidates = scanned.filter(col("text").isNotNull())
    notices = _extract_notices(candidates, is_license_file, may_match)
    spans = _runs(candidates, max_words or 0, may_match)
    matches = _find_best_matches(notices, postings).union(
        _find_best_matches(spans, postings)
    )
    direct_matches = (
        matches.filter(col("match.similarity") >= min_similarity)
        .groupBy("row")
        .agg(F.min("match").alias("own"))
    )
    matched = materialize(
        scanned.drop("text")
        .join(direct_matches, "row", "left")
        .withColumn("directory", _directory_segments())
    )
    resolved = join_lookup(
        matched, _resolve_inherited_licenses(matched, is_license_file), ["directory"]
    )

    has_direct_match = col("own").isNotNull()
    match = coalesce("own", "above.own")
    direct_origin = when(is_license_file, "license_file").otherwise("header")
    return resolved.select(
        "doc_id",
        "path",
        match["license"].alias("license"),
        match["similarity"].alias("similarity"),
        when(has_direct_match, direct_origin)
        .when(col("above").isNotNull(), "inherited")
        .alias("origin"),
        when(has_direct_match, col("path"))
        .otherwise(col("above.path"))
        .alias("declared_in"),
    )


def _may_match(postings: DataFrame, min_similarity: float) -> Column:
    """Build a prefilter that is false only if no passage of ``text``, nor all of it, can reach ``min_similarity``.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of the template's unit vector
    restricted to terms in the text. The bound also holds for passages, whose terms are a subset of the text's.
    """
    rows = postings.collect()
    squared_weights = defaultdict(dict)
    for row in rows:
        for posting in row.postings:
            squared_weights[posting.template][row.term] = posting.unit_weight**2
    templates = from_json(
        lit(json.dumps(list(squared_weights.values()))), "array<map<string, double>>"
    )

    def can_reach_threshold(terms: Column, template: Column) -> Column:
        squared_norm = aggregate(
            terms, lit(0.0), lambda acc, term: acc + coalesce(template[term], lit(0.0))
        )
        # The tolerance accounts for rounding in the similarity scores.
        return sqrt(squared_norm) >= min_similarity - 1e-9

    known_terms = F.filter(
        _extract_terms(col("text")), lambda term: term.isin([row.term for row in rows])
    )
    return let(
        array_distinct(known_terms),
        lambda terms: exists(
            templates, lambda template: can_reach_threshold(terms, template)
        ),
    )


def _extract_notices(
    files: DataFrame, is_license_file: Column, may_match: Column
) -> DataFrame:
    """Extract the paragraphs, lines, sentences and whole licence files that pass the prefilter."""
    full_text = array_compact(array(when(is_license_file, col("text"))))
    passages = concat(
        full_text,
        *(
            split("text", pattern)
            for pattern in (_PARAGRAPH_END_PATTERN, r"\n", _SENTENCE_END_PATTERN)
        )
    )
    notices = files.select(
        "row", posexplode(array_distinct(passages)).alias("place", "text")
    )
    return notices.filter(may_match).repartition("row", "place")


def _runs(files: DataFrame, max_words: int, may_match: Column) -> DataFrame:
    """Extract the multi-paragraph spans that fit within ``max_words`` and pass the prefilter.

    Only words between a span's first and last paragraph count towards the limit, which allows for names in a
    notice. Spans overlap, so they are assembled only after the paragraphs are shuffled.
    """
    file_window = Window.partitionBy("row")
    size = col("size")
    ordered_window = file_window.orderBy("number")
    span_window = file_window.orderBy("start").rangeBetween(0, max_words)
    paragraphs = files.select(
        "row", posexplode(split("text", _PARAGRAPH_END_PATTERN)).alias("number", "text")
    )
    non_empty = with_columns_evaluated_once(
        paragraphs, size=F.size(_extract_words(col("text")))
    ).filter(size > 0)
    with_offsets = non_empty.withColumns(
        {
            "start": F.sum(size).over(ordered_window) - size,
            "first": lag("text").over(ordered_window),
        }
    )
    span_tail = sort_array(collect_list(struct("start", "text")).over(span_window))[
        "text"
    ]
    longest_spans = (
        with_offsets.dropna()
        .withColumn("rest", span_tail)
        .withColumn("text", concat_ws("\n", "first", "rest"))
    )

    spans = longest_spans.filter(may_match).withColumn(
        "length", explode(sequence(lit(1), F.size("rest")))
    )
    span_id = col("start") * (max_words + 1) + col("length")
    text = concat_ws("\n", "first", F.slice("rest", 1, col("length")))
    return spans.select("row", span_id.alias("place"), text.alias("text")).filter(
        may_match
    )


def _extract_words(text: Column) -> Column:
    """Tokenize text into lowercase words and version numbers, normalising "licence" to "license"."""
    normalised = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(r"\p{L}++|\d++(?:\.\d++)?"), 0)


def _extract_terms(text: Column) -> Column:
    """Extract word unigrams and bigrams from text."""

    def append_bigrams(words: Column) -> Column:
        bigrams = zip_with(
            words, F.slice(words, 2, F.size(words)), lambda a, b: concat(a, lit(" "), b)
        )
        return concat(words, array_compact(bigrams))

    return let(_extract_words(text), append_bigrams)


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each unigram and bigram ``term`` in each ``text``."""
    grouped_terms = texts.select(
        *keys, explode(_extract_terms(col("text"))).alias("term")
    ).groupBy(*keys, "term")
    return grouped_terms.agg((1 + log(count("*"))).alias("tf"))


def _build_inverted_index(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Map each ``term`` to its ``idf`` and a postings list of templates with L2-normalised weights."""
    licenses_with_term = F.size(collect_set("license").over(Window.partitionBy("term")))
    idf = 1 + log(num_licenses / licenses_with_term)
    weight = col("tf") * col("idf")
    weighted = _compute_term_frequencies(templates, "template", "license").withColumn(
        "idf", idf
    )
    weighted = weighted.withColumn(
        "norm", sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    posting = struct(
        "template", "license", "norm", (weight / col("norm")).alias("unit_weight")
    )
    return broadcast_if_small(
        weighted.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))
    )


def _find_best_matches(notices: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each notice's best template ``match`` by cosine similarity. Better matches sort first."""
    notice_keys = ["row", "place"]
    terms = _compute_term_frequencies(notices, *notice_keys)
    # Out-of-vocabulary terms get the minimum IDF, so names and dates have little effect on a header's score.
    weight = col("tf") * coalesce("idf", lit(1.0))
    weighted = terms.join(postings, "term", "left")
    weighted = weighted.withColumn(
        "weight", weight / sqrt(F.sum(weight**2).over(Window.partitionBy(*notice_keys)))
    )
    similarities = (
        weighted.select(*notice_keys, "weight", inline("postings"))
        .groupBy(*notice_keys, "template", "license", "norm")
        .agg(F.round(F.sum(col("weight") * col("unit_weight")), 9).alias("similarity"))
    )
    score = F.round(col("similarity") * col("norm"), 6)
    is_proprietary = col("license") == PROPRIETARY
    match = struct(
        is_proprietary.alias("reserves"),
        (-score).alias("doubt"),
        "license",
        "similarity",
    )
    return similarities.groupBy(*notice_keys).agg(
        min_by(match, struct(-col("similarity"), match)).alias("match")
    )


def _directory_segments() -> Column:
    """Split the directory part of ``path`` into an array, dropping empty and ``.`` segments."""
    segments = split(regexp_extract("path", r"(?s)^(.*)/", 1), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def _resolve_inherited_licenses(files: DataFrame, is_license_file: Column) -> DataFrame:
    """Return the match and path of the best licence file in each ``directory`` or its nearest ancestor with one."""
    license_files = files.filter(
        is_license_file & col("own").isNotNull()
    ).withColumnRenamed("directory", "ancestor")
    directory_licenses = license_files.groupBy("ancestor").agg(
        F.min(struct("own", "path")).alias("above")
    )
    depths = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(expr("sequence(0, size(directory))")))
    )
    ancestors = depths.dropna().withColumn(
        "ancestor", F.slice("directory", 1, col("depth"))
    )
    licensed_ancestors = join_lookup(
        ancestors, directory_licenses, ["ancestor"]
    ).filter(col("above").isNotNull())
    return licensed_ancestors.groupBy("directory").agg(
        max_by("above", "depth").alias("above")
    )
