"""Extract a web page's article text as its highest-scoring contiguous token span.

Follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
A word's score is the probability that similar words belong to an article, and a tag's penalty is proportional to the
probability that similar tags do not. Both probabilities are estimated from labelled pages.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import string_or_empty
from blottermap.llm.html_tokens import PROSE_TAGS, Token, tokenize

TRAINING_PAGES = 5_000

# A tag that never occurs within an article outweighs this many words that always do.
TAG_PENALTY = 8.0

# Prior probability that a token in each region is content, and the prior's strength as a pseudocount of tokens.
PRIOR_BY_REGION = {"inside": 0.99, "outside": 0.01, "dense": 0.98, "sparse": 0.05}
PRIOR_TOKENS = 2

MAX_LENGTH_BUCKET = 7


@dataclass(frozen=True)
class TokenWeights:
    """Token counts per feature prefix, within articles (``content``) and in total (``seen``)."""

    content: Mapping[tuple[str, ...], int] = field(default_factory=dict)
    seen: Mapping[tuple[str, ...], int] = field(default_factory=dict)

    def weight(self, token_features: tuple[str, ...]) -> float:
        """Return a positive score for a word or a negative score for a tag. Rare features back off to coarser ones."""
        region, kind = token_features[:2]
        probability = PRIOR_BY_REGION[region]
        for prefix in _feature_prefixes(token_features):
            content_count = self.content.get(prefix, 0)
            total_count = self.seen.get(prefix, 0)
            probability = (content_count + PRIOR_TOKENS * probability) / (
                total_count + PRIOR_TOKENS
            )
        return TAG_PENALTY * (probability - 1) if kind.endswith("tag") else probability


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row, without a shuffle.

    The entire ``html`` is parsed, even if malformed. Blocks are joined with one space, and ties go to the first span.
    A null or boilerplate-only page produces empty text. Duplicate rows and rows with null IDs or URLs each get a
    result, other columns may have any name, and empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def extract_articles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_weight = cache(weights.weight)

        def extract_article(tokens: list[Token]) -> str:
            scores = (
                cached_weight(features(token)) * (token.n_words or 1)
                for token in tokens
            )
            return _join_token_text(tokens[find_max_subarray(scores)])

        for batch in batches:
            yield pa.array(
                [extract_article(tokenize(html.as_py())) for html in batch], pa.string()
            )

    extracted = pages.select(
        "page_id", "url", extract_articles(string_or_empty("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from ``html`` and article ``text``, skipping pages where that text is empty or not found.

    Each page is tokenized twice, with and without landmarks, so the weights also cover pages that have none. Features
    come from fixed vocabularies, so fewer than 4,000 rows are collected to the driver.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, text in zip(batch["html"], batch["text"]):
                for use_landmarks in (True, False):
                    counts.update(
                        _label_token_features(
                            tokenize(html.as_py(), use_landmarks), text.as_py()
                        )
                    )
        rows = [
            {"features": key, "is_content": label, "n": n}
            for (key, label), n in counts.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    pages = labelled_pages.select(
        string_or_empty("html").alias("html"), string_or_empty("text").alias("text")
    )
    partial_counts = pages.mapInArrow(
        count_tokens, "features array<string>, is_content boolean, n long"
    )
    content_counts = Counter()
    total_counts = Counter()
    for token_features, is_content, n in (
        partial_counts.groupBy("features", "is_content").sum("n").collect()
    ):
        for prefix in _feature_prefixes(tuple(token_features)):
            content_counts[prefix] += n * is_content
            total_counts[prefix] += n
    return TokenWeights(content_counts, total_counts)


def label_by_landmarks(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> DataFrame:
    """Label pages for ``fit_weights`` automatically, taking ``text`` from the article or main landmark.

    Samples about ``max_pages`` pages by a hash of ID and content, regardless of table size.
    """

    @F.arrow_udf("string")
    def extract_landmark_text(batch: pa.Array) -> pa.Array:
        landmark_tokens = (
            [token for token in tokenize(html.as_py()) if token.region == "inside"]
            for html in batch
        )
        return pa.array(map(_join_token_text, landmark_tokens), pa.string())

    bucket = F.pmod(F.xxhash64("page_id", "html"), F.lit(max(pages.count(), 1)))
    return pages.filter(bucket < max_pages).select(
        "html", extract_landmark_text(string_or_empty("html")).alias("text")
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def features(token: Token) -> tuple[str, ...]:
    """Return a token's features, most informative first: region, kind, tag and length bucket."""
    if token.text:
        kind = "links" if token.is_mostly_links else "words"
    else:
        kind = "prose tag" if token.tag in PROSE_TAGS else "layout tag"
    return (
        token.region,
        kind,
        token.tag,
        str(min(token.n_words.bit_length(), MAX_LENGTH_BUCKET)),
    )


def _feature_prefixes(token_features: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [token_features[:n] for n in range(2, len(token_features) + 1)]


def _join_token_text(tokens: list[Token]) -> str:
    return " ".join(token.text for token in tokens if token.text)


def _label_token_features(
    tokens: list[Token], article: str
) -> Iterator[tuple[tuple[str, ...], bool]]:
    """Yield each token's features and whether it falls within the article, which is matched ignoring whitespace.

    Tags at the article boundaries are skipped, since some belong to the article and some do not.
    """
    token_texts = ["".join(token.text.split()) for token in tokens]
    article_text = "".join(article.split())
    article_start = "".join(token_texts).find(article_text)
    if article_text and article_start >= 0:
        article_end = article_start + len(article_text)
        for token, offset in zip(tokens, accumulate(map(len, token_texts), initial=0)):
            if token.text or offset not in (article_start, article_end):
                yield features(token), article_start <= offset < article_end
