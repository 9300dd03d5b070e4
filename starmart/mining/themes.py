"""Extract complaint themes from reviews and break them down by product category.

Comments are split into clauses. A phrase is a complaint if it is frequent in low-score reviews and
much rarer in the others. Each clause of a low-score review is assigned its complaint phrase with
the highest coverage (frequency times word count), so overlapping n-grams merge into one theme.
Themes are derived from the data alone; the only word list is Spark's Portuguese stop words.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
)

from starmart.functions.amounts import safe_divide
from starmart.operators.filters import drop_nulls
from starmart.operators.groups import dedupe_last
from starmart.operators.joins import skew_join
from starmart.schemas import LOW_SCORE
from starmart.storage.scratch import stage

_CATEGORY_COLUMN = "product_category_name"
_REVIEW_KEYS = ["review_id", "order_id"]

# A clause ends at punctuation, a line break, "e" (and) or "mas" (but).
_CLAUSE_DELIMITER_PATTERN = r"[.,;:!?\r\n]+|\s(?:e|mas)\s"
_NON_WORD_PATTERN = r"[^\p{L}\p{M}]+"
# These stop words are kept because they negate a clause's meaning.
_NEGATIONS = {"não", "nem", "sem"}
_NGRAM_SIZES = (2, 3, 4)
# Minimum number of reviews per theme, regardless of dataset size.
_MIN_REVIEWS = 3


def _extract_review_clauses(reviews: DataFrame) -> DataFrame:
    """Split the title and message of each scored review's latest version into distinct clauses."""
    latest = dedupe_last(
        drop_nulls(reviews, [*_REVIEW_KEYS, "review_score"]), _REVIEW_KEYS
    )
    text = lower(concat_ws(".", "review_comment_title", "review_comment_message"))
    raw_clauses = split(text, _CLAUSE_DELIMITER_PATTERN)
    clauses = transform(
        raw_clauses, lambda raw: trim(regexp_replace(raw, _NON_WORD_PATTERN, " "))
    )
    return latest.select(
        *_REVIEW_KEYS,
        (col("review_score") <= LOW_SCORE).alias("is_low"),
        array_remove(array_distinct(clauses), "").alias("clauses"),
    )


def _extract_phrases(clauses: DataFrame) -> DataFrame:
    """Remove stop words and explode each ``clause`` into one ``phrase`` row per distinct n-gram."""
    stop_words = set(StopWordsRemover.loadDefaultStopWords("portuguese")) - _NEGATIONS
    remover = StopWordsRemover(
        inputCol="all_words",
        outputCol="words",
        stopWords=sorted(stop_words),
        caseSensitive=True,
    )
    tokenised = remover.transform(clauses.withColumn("all_words", split("clause", " ")))
    ngram_stages = [
        NGram(n=n, inputCol="words", outputCol=f"runs_of_{n}") for n in _NGRAM_SIZES
    ]
    phrases = array_distinct(concat(*(ngram.getOutputCol() for ngram in ngram_stages)))
    other_cols = clauses.drop("clause").columns
    return (
        PipelineModel(ngram_stages)
        .transform(tokenised)
        .select(*other_cols, explode(phrases).alias("phrase"))
    )


def _assign_clause_themes(
    mentions: DataFrame, min_reviews: int, min_frequency_ratio: float
) -> DataFrame:
    """Return each distinct complaint clause with its ``theme`` and low-score count (``low``)."""
    clauses = mentions.groupBy("clause").agg(
        count_if("is_low").alias("low"), count_if(~col("is_low")).alias("other")
    )
    # Phrase rows use a surrogate key because the clause text can be as long as a whole comment.
    clauses = stage(
        clauses.withColumn("clause_no", monotonically_increasing_id()), "clauses"
    )
    total_low, total_other = (
        total or 0 for total in clauses.agg(F.sum("low"), F.sum("other")).first()
    )

    phrase_counts = _extract_phrases(clauses).groupBy("phrase")
    phrase_counts = phrase_counts.agg(
        F.sum("low").alias("in_low"), F.sum("other").alias("in_other")
    )
    frequency_ratio = (col("in_low") / max(total_low, 1)) / (
        (col("in_other") + 1) / (total_other + 1)
    )
    complaint_phrases = phrase_counts.filter(
        (col("in_low") >= min_reviews) & (frequency_ratio >= min_frequency_ratio)
    )

    low_score_clauses = clauses.filter("low > 0")
    coverage = col("in_low") * size(split("phrase", " "))
    candidates = skew_join(
        _extract_phrases(low_score_clauses), complaint_phrases, "phrase"
    ).groupBy("clause_no")
    themes = candidates.agg(max_by("phrase", struct(coverage, "phrase")).alias("theme"))
    return low_score_clauses.join(themes, "clause_no").select("clause", "low", "theme")


def find_complaint_themes(
    reviews: DataFrame,
    order_categories: DataFrame,
    support_divisor: int = 200,
    min_frequency_ratio: float = 3.0,
) -> DataFrame:
    """Return one row per complaint theme and product category of the reviewed orders.

    A theme must appear in at least one in ``support_divisor`` low-score reviews, and its phrase
    must be at least ``min_frequency_ratio`` times as frequent there as in other reviews.
    ``example`` is its most frequent clause. ``complaint_rate`` is the fraction of all the
    category's reviews that mention it, and ``lift`` is that rate divided by the overall rate.
    Orders without a known category are grouped under a null category.
    """
    review_clauses = stage(_extract_review_clauses(reviews), "review-clauses")
    review_count, low_score_count = review_clauses.agg(
        count("*"), count_if("is_low")
    ).first()
    min_reviews = max(_MIN_REVIEWS, low_score_count // support_divisor)
    mentions = review_clauses.select(
        *_REVIEW_KEYS, "is_low", explode("clauses").alias("clause")
    )
    clause_themes = stage(
        _assign_clause_themes(mentions, min_reviews, min_frequency_ratio),
        "clause-themes",
    )
    review_themes = skew_join(mentions.filter("is_low"), clause_themes, "clause")
    review_themes = review_themes.select(*_REVIEW_KEYS, "theme").distinct()

    # Rows with a null theme count all reviews. Pre-aggregate by order to limit join fan-out.
    combined = review_themes.unionByName(
        review_clauses.select(*_REVIEW_KEYS), allowMissingColumns=True
    )
    per_order = combined.groupBy("order_id", "theme").count()
    categorised = skew_join(per_order, order_categories, "order_id", "left")
    per_category = categorised.groupBy("theme", _CATEGORY_COLUMN).agg(
        F.sum("count").alias("reviews")
    )
    per_category = stage(per_category, "theme-categories")

    example = max_by("clause", struct("low", "clause")).alias("example")
    themes = review_themes.groupBy("theme").agg(count("*").alias("theme_reviews"))
    themes = themes.filter(col("theme_reviews") >= min_reviews)
    themes = themes.join(clause_themes.groupBy("theme").agg(example), "theme")
    category_totals = per_category.filter(isnull("theme"))
    category_totals = category_totals.select(
        _CATEGORY_COLUMN, col("reviews").alias("category_reviews")
    )

    rate = safe_divide("reviews", "category_reviews")
    theme_categories = skew_join(per_category, themes, "theme")
    return skew_join(
        theme_categories, category_totals, _CATEGORY_COLUMN, match_nulls=True
    ).select(
        "theme",
        "example",
        "theme_reviews",
        _CATEGORY_COLUMN,
        "reviews",
        "category_reviews",
        rate.alias("complaint_rate"),
        (rate * review_count / col("theme_reviews")).alias("lift"),
    )
