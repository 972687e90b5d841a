"""Detect the license of each file across many repositories, using only built-in Spark functions.

Passages containing legal keywords are matched to license templates by cosine similarity of sparse TF-IDF vectors. A
file without its own notice inherits from the nearest license file in the same directory or an ancestor directory.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blottermap.llm.corpus import (
    evaluate_once,
    string_or_empty,
    materialize_with_row_ids,
)
from blottermap.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from blottermap.operators.relational import join_around_hot_keys
from blottermap.storage.scratch import write_scratch_table

MIN_COSINE = 0.6
COSINE_DIGITS = 9
UNRECOGNIZED = "NOASSERTION"

# Token windows are sized to fit a template, which inflates their cosine similarity, so they need a higher threshold.
CLOSE_MATCH_COSINE = 0.85

# Broadcast template vectors if the templates total at most this many characters; otherwise use a shuffle join.
MAX_BROADCAST_CHARS = 8 * 2**20

# A lowercased passage must contain one of these keywords to be a candidate license notice.
LEGAL_WORDS = (
    "licens",
    "licenc",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "released under",
    "distributed under",
)

LICENSE_FILE = r"(?i)\A(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]+(?:\.\d+)?|\.lesser)?(?:\.(?:txt|md|rst))?\z"
COPYRIGHT_LINE = (
    r"(?:copyright|©|\(c\))[ ©(c)]*\d{4}(?:(?!all rights|licen[sc]ed|released)[^\n.])*+"
)
SENTENCE_END = r"[.!?;]\s|\s\|\s|/\*|\*/|<!--|-->"
TERM = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return ``license``, ``cosine``, ``origin`` and ``license_path`` for each ``(doc_id, repo, path, text)`` row.

    Notices are detected anywhere in the text, as a paragraph, line or sentence that meets ``min_cosine``, or as a token
    window that also meets ``CLOSE_MATCH_COSINE``. The origin is ``license_file`` or ``header`` if the file declares its
    own license, and otherwise ``inherited`` from ``license_path``. All four columns are null if no license is found. A
    license file that matches no template is ``NOASSERTION``, which overrides licenses in ancestor directories. If
    several licenses match, grants rank above "all rights reserved", then closer matches, then ascending name and path.

    If a license file matches a full license text at the same higher threshold and contains its title, that license
    takes precedence over any passage-level match.

    Null texts, paths and repositories are treated as empty, and empty path segments are ignored. Duplicate rows and
    null IDs each produce a result, extra columns may have any name, and empty input returns an empty result.
    """
    parsed_files = materialize_with_row_ids(_extract_passages(files), "row_no", "files")
    notice_matches = _match_license_notices(
        parsed_files, [t for t in templates if not t.title], min_cosine
    )
    full_matches = _match_full_license_texts(
        parsed_files,
        [t for t in templates if t.title],
        max(min_cosine, CLOSE_MATCH_COSINE),
    )
    null_cosine = F.lit(None).cast("double")
    unrecognized = F.when(
        F.col("is_license_file"),
        _match_struct(F.lit(UNRECOGNIZED), null_cosine, null_cosine),
    )
    joined = (
        parsed_files.drop("passages", "words")
        .join(notice_matches, "row_no", "left")
        .join(full_matches, "row_no", "left")
    )
    declared = joined.withColumn(
        "own", F.coalesce("copied", "stated", unrecognized)
    ).drop("copied", "stated")
    scanned_files = write_scratch_table(declared, "own-licenses")

    inherited = write_scratch_table(
        _find_nearest_license_files(scanned_files), "inherited-licenses"
    )
    return join_around_hot_keys(scanned_files, inherited, ["directory"]).selectExpr(
        "doc_id",
        "repo",
        "path",
        "coalesce(own, nearest.own).license as license",
        "coalesce(own, nearest.own).cosine as cosine",
        """case
            when is_license_file then 'license_file'
            when own is not null then 'header'
            when nearest is not null then 'inherited'
        end as origin""",
        "if(own is null, nearest.path, path) as license_path",
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's ``directory`` (an array starting with the repository) and its candidate ``passages``.

    Passages are tokenized with ``_extract_terms``: first the full text of a license file, then the paragraphs, lines
    and sentences containing a legal keyword. For files with a legal keyword, ``words`` holds every token in the file.
    Both arrays are empty for most files.
    """

    def split_and_filter(texts: Column, separator: str) -> Column:
        return F.filter(
            F.flatten(F.transform(texts, lambda text: F.split(text, separator))),
            _has_legal_keyword,
        )

    def append_lines_and_sentences(paragraphs: Column) -> Column:
        return F.concat(
            paragraphs,
            split_and_filter(paragraphs, "\n"),
            split_and_filter(paragraphs, SENTENCE_END),
        )

    def parse_texts(legal_texts: Column) -> Column:
        segments = evaluate_once(
            split_and_filter(legal_texts, r"\n[ \t\r]*+\n"), append_lines_and_sentences
        )
        license_text = F.when(F.col("is_license_file"), full_text).otherwise(F.array())
        passages = F.transform(F.array_union(license_text, segments), _extract_terms)
        return F.array(
            F.struct(
                passages.alias("passages"),
                F.flatten(F.transform(legal_texts, _tokenize)).alias("words"),
            )
        )

    full_text = F.array(F.lower(string_or_empty("text")))
    path_parts = F.filter(
        F.split(string_or_empty("path"), r"[/\\]"), lambda part: ~part.isin("", ".")
    )
    dir_parts = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    with_path_info = files.select(
        "doc_id",
        "repo",
        "path",
        "text",
        F.array_prepend(dir_parts, string_or_empty("repo")).alias("directory"),
        F.coalesce(F.try_element_at(path_parts, F.lit(-1)), F.lit(""))
        .rlike(LICENSE_FILE)
        .alias("is_license_file"),
    )
    return with_path_info.select(
        "*",
        F.inline(evaluate_once(F.filter(full_text, _has_legal_keyword), parse_texts)),
    ).drop("text")


def _has_legal_keyword(lower_text: Column) -> Column:
    return reduce(or_, (lower_text.contains(keyword) for keyword in LEGAL_WORDS))


def _tokenize(lower_text: Column) -> Column:
    """Split text into words and version numbers, normalizing "v2.0" to "2"."""
    return F.regexp_extract_all(
        F.regexp_replace(lower_text, r"v(?=\d)|(?<=\d)\.0\b", " "), F.lit(TERM), 0
    )


def _extract_terms(lower_text: Column) -> Column:
    """Strip copyright holder notices and tokenize the remaining text."""
    return _tokenize(F.regexp_replace(lower_text, COPYRIGHT_LINE, " "))


def _template_terms(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    licenses, texts = (
        F.lit([t[field] for t in templates]).cast("array<string>") for field in range(2)
    )
    df = spark.range(1).select(F.posexplode(texts).alias("template", "text"))
    return df.select(
        "template",
        licenses[F.col("template")].alias("license"),
        _extract_terms(F.lower("text")).alias("terms"),
    )


def _broadcast_if_small(
    lookup: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    is_small = sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARS
    return F.broadcast(lookup) if is_small else lookup


def _unseen_idf(templates: Sequence[LicenseTemplate]) -> float:
    return 1 + math.log(1 + len({template.license for template in templates}))


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    terms = passages.select(*keys, F.explode_outer("terms").alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.ln(F.count("*"))).alias("tf"))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build an index of each term's ``idf`` and its ``postings`` in the L2-normalized template vectors.

    Document frequency counts licenses rather than templates, since the goal is to distinguish between licenses.
    """
    terms = _term_frequencies(_template_terms(spark, templates), "template", "license")
    n_licenses = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    unit_weight = weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    vectors = terms.withColumn(
        "idf", _unseen_idf(templates) - F.ln(1 + n_licenses)
    ).withColumn("unit_weight", unit_weight)
    posting = F.struct("template", "license", "unit_weight")
    index = vectors.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )
    return write_scratch_table(index, "license-index")


def _build_anchors(index: DataFrame, templates: Sequence[LicenseTemplate]) -> DataFrame:
    """Return each template's legal keywords as ``word`` and ``offset``, with its ``length`` and ``unit_weights``."""
    weights = F.map_from_entries(F.collect_list(F.struct("term", "unit_weight"))).alias(
        "unit_weights"
    )
    vectors = (
        index.filter("term is not null")
        .select("term", F.inline("postings"))
        .groupBy("template")
        .agg(weights)
    )
    words = _template_terms(index.sparkSession, templates).select(
        "template",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "word"),
    )
    is_keyword = reduce(
        or_, (F.col("word").contains(phrase.split()[0]) for phrase in LEGAL_WORDS)
    )
    return write_scratch_table(
        words.filter(is_keyword).join(vectors, "template"), "license-anchors"
    )


def _extract_candidate_windows(
    parsed_files: DataFrame,
    index: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_cosine: float,
) -> DataFrame:
    """Extract template-length windows of ``terms`` by aligning each template with a file on a shared legal keyword.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the window's terms, so most
    windows are pruned by a row-level filter. Tokens are split into overlapping blocks to avoid copying a whole file
    into each row.
    """
    anchors = _build_anchors(index, templates)
    step = anchors.agg(F.max("length")).first()[0] or 1
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    blocks = F.transform(starts, lambda start: F.slice("words", start, 2 * step))
    shared_terms = "array_intersect(terms, map_keys(unit_weights))"
    upper_bound = F.expr(
        f"sqrt(aggregate({shared_terms}, 0D, (so_far, term) -> so_far + pow(unit_weights[term], 2)))"
    )
    return (
        parsed_files.filter("size(words) > 0")
        .select("row_no", F.posexplode(blocks).alias("block_no", "block"))
        .select("*", F.posexplode("block").alias("place", "word"))
        .join(_broadcast_if_small(anchors, templates), "word")
        .withColumn("start", F.col("place") - F.col("offset"))
        .filter(f"start < {step} and (start >= 0 or block_no = 0)")
        .withColumn(
            "terms",
            F.expr("slice(block, greatest(start, 0) + 1, length + least(start, 0))"),
        )
        .filter(F.round(upper_bound, COSINE_DIGITS) >= min_cosine)
        .select("row_no", "terms")
    )


def _match_license_notices(
    parsed_files: DataFrame, templates: Sequence[LicenseTemplate], min_cosine: float
) -> DataFrame:
    """Return each file's best license notice match as ``stated``."""
    index = _build_inverted_index(parsed_files.sparkSession, templates)
    window_threshold = max(min_cosine, CLOSE_MATCH_COSINE)
    passages = parsed_files.select(
        "row_no",
        F.explode("passages").alias("terms"),
        F.lit(min_cosine).alias("needed"),
    )
    windows = _extract_candidate_windows(
        parsed_files, index, templates, window_threshold
    ).withColumn("needed", F.lit(window_threshold))
    return (
        _match_passages(passages.union(windows), index, templates)
        .groupBy("row_no")
        .agg(F.min("match").alias("stated"))
    )


def _match_full_license_texts(
    parsed_files: DataFrame, templates: Sequence[LicenseTemplate], min_cosine: float
) -> DataFrame:
    """Return each license file's full-text match as ``copied``.

    Full license texts reference each other, so they are indexed separately to keep the IDF of license names high for
    notices. The title must also match because derived licenses, such as the AGPL from the GPL, are nearly identical.
    """

    def join_and_pad(terms: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(terms, " "), F.lit(" "))

    def match_titles(text: Column) -> Column:
        title_matches = (
            F.when(
                text.contains(join_and_pad(_tokenize(F.lit(t.title.lower())))),
                t.license,
            )
            for t in templates
        )
        return F.array_compact(F.array(*title_matches).cast("array<string>"))

    files = parsed_files.filter("is_license_file").selectExpr(
        "row_no", "passages[0] as terms"
    )
    files = files.withColumns(
        {
            "needed": F.lit(min_cosine),
            "titled": evaluate_once(join_and_pad(F.col("terms")), match_titles),
        }
    )
    matches = _match_passages(
        files.filter("size(titled) > 0"),
        _build_inverted_index(parsed_files.sparkSession, templates),
        templates,
    )
    return matches.filter("array_contains(titled, match.license)").selectExpr(
        "row_no", "match as copied"
    )


def _match_passages(
    passages: DataFrame, index: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return passages with a ``match``. Licenses are copied verbatim, so passages are deduplicated before scoring."""
    digest = F.unhex(
        F.sha2(F.concat_ws(" ", F.col("needed").cast("string"), "terms"), 256)
    )
    hashed_passages = write_scratch_table(
        passages.withColumn("passage", digest), "passages"
    )
    unique_passages = hashed_passages.select(
        "passage", "terms", "needed"
    ).dropDuplicates(["passage"])
    matches = write_scratch_table(
        _find_best_matches(unique_passages, index, templates), "matches"
    )
    return join_around_hot_keys(
        hashed_passages.drop("terms"), matches, ["passage"], "inner"
    )


def _find_best_matches(
    passages: DataFrame, index: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the best ``match`` for each passage that meets its ``needed`` cosine threshold.

    Cosine similarity is bounded by the norm of the passage's unit vector restricted to the template vocabulary. This
    bound alone prunes ordinary prose before the posting lists are exploded.
    """

    def l2_norm(weights: Column) -> Column:
        return F.sqrt(F.sum(weights**2).over(Window.partitionBy("passage")))

    weight = F.col("tf") * F.coalesce("idf", F.lit(_unseen_idf(templates)))
    similarities = (
        _term_frequencies(passages, "passage", "needed")
        .join(_broadcast_if_small(index, templates), "term", "left")
        .withColumns(
            {
                "weight": weight / l2_norm(weight),
                "limit": l2_norm(F.expr("tf * idf")) / l2_norm(weight),
            }
        )
        .filter(F.round("limit", COSINE_DIGITS) >= F.col("needed"))
        .select("passage", "needed", "weight", F.inline("postings"))
        .groupBy("passage", "needed", "template", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("unit_weight")), COSINE_DIGITS).alias(
                "cosine"
            )
        )
    )
    best_match = F.min(
        _match_struct(F.col("license"), F.col("cosine"), F.col("needed"))
    ).alias("match")
    return similarities.filter("cosine >= needed").groupBy("passage").agg(best_match)


def _match_struct(license: Column, cosine: Column, needed: Column) -> Column:
    """Build a struct that sorts the best match first. Cosine distance is normalized by the maximum allowed distance."""
    tier = (
        F.when(license == UNRECOGNIZED, 2)
        .when(license == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    fields = {
        "tier": tier,
        "distance": F.try_divide(1 - cosine, 1 - needed),
        "license": license,
        "cosine": cosine,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_nearest_license_files(scanned_files: DataFrame) -> DataFrame:
    """Find the ``nearest`` license file for each directory. Ancestors are exploded per directory, not per file."""
    license_files = scanned_files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    declared = write_scratch_table(
        license_files.agg(F.min(F.struct("own", "path")).alias("file")), "license-files"
    )
    directories = write_scratch_table(
        scanned_files.filter("own is null").select("directory").distinct(),
        "directories",
    )
    ancestors = directories.selectExpr(
        "directory",
        "explode(transform(directory, (name, depth) -> slice(directory, 1, depth + 1))) as ancestor",
    )
    ancestor_licenses = join_around_hot_keys(ancestors, declared, ["ancestor"], "inner")
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("file", F.size("ancestor")).alias("nearest")
    )
