"""License notice detection using MinHash LSH over sliding windows, in DataFrame operations only.

A template's scale is its length in shingles, rounded up to a power of two. For each scale, texts
are split into windows of size 2 * scale with stride scale / 2, so a copy of a template fits in one
window even if it is 50% longer. Sizing windows to the template puts a lower bound on the Jaccard
similarity of a match, which determines the number of LSH bands.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.expressions import bind_once
from queuelens.llm.tables import (
    broadcast_if_small,
    select_texts_with_id,
    scratch_tables,
)
from queuelens.operators.joins import join_skewed
from queuelens.session import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3
ROWS_PER_BAND = 2


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Find the `templates` (`license`, `text`) in full documents, ignoring case and punctuation.

    A template matches a window containing at least `min_containment` of its distinct three-word
    shingles. LSH retrieves such a pair with probability at least `collision_probability`, and
    every candidate is verified exactly. When matches overlap, such as two versions of a notice,
    only the best fit is kept, including ties. The other templates can still match elsewhere.

    Returns one row per `doc_id` with the sorted `licenses` and their `matches`. Each match holds
    the `license`, `containment` and word offsets [`start`, `end`) of a template's best
    occurrence, with ties broken by earliest position.

    Null and empty texts never match, nor do templates with a null license or under three words.
    Templates are deduplicated. Matches from rows sharing a `doc_id` are merged, and rows with a
    null `doc_id` are dropped. Other columns are ignored, and either input may be empty.
    """
    texts = select_texts_with_id(documents)
    with scratch_tables(documents.sparkSession) as store:
        catalog = store(_build_template_catalog(templates, min_containment))
        # Lower bound on the Jaccard similarity between a template and a matching window.
        max_union_size = 2 * F.col("scale") + F.size("shingles") - F.col("needed")
        min_similarity = catalog.agg(F.min(F.col("needed") / max_union_size)).first()[0]
        num_bands = required_band_count(min_similarity or 0.5, collision_probability)
        windows = store(
            _build_sliding_windows(
                texts, broadcast_if_small(store(_vocabulary(catalog)))
            )
        )
        matched_windows = join_skewed(
            windows, _match_templates(windows, catalog, num_bands), ["scale", "found"]
        )
        best_matches = materialize(_select_best_matches(matched_windows))
    matches = F.coalesce("matches", F.array())
    return (
        texts.select("doc_id")
        .distinct()
        .join(best_matches, "doc_id", "left")
        .select(
            "doc_id",
            F.array_sort(F.array_distinct(matches["license"])).alias("licenses"),
            matches.alias("matches"),
        )
    )


def required_band_count(similarity: float, probability: float) -> int:
    """Return the bands needed for sets of this Jaccard similarity to collide with `probability`."""
    return math.ceil(
        math.log1p(-probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(WORD_PATTERN), 0)


def _word_ngrams(words: Column) -> Column:
    """Return all n-grams of `SHINGLE_WORDS` words as an array of structs."""
    num_ngrams = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice(words, i + 1, num_ngrams) for i in range(SHINGLE_WORDS))
    )


def _ngram_to_shingle(group: Column) -> Column:
    return F.concat_ws(" ", *(group[str(i)] for i in range(SHINGLE_WORDS)))


def _build_template_catalog(templates: DataFrame, min_containment: float) -> DataFrame:
    """Compute each template's distinct `shingles`, `scale` and match threshold (`needed`)."""
    shingled = templates.select("license", _words("text").alias("words")).select(
        "license",
        F.transform(_word_ngrams(F.col("words")), _ngram_to_shingle).alias("sequence"),
    )
    valid_templates = shingled.filter(
        F.col("license").isNotNull() & (F.size("sequence") > 0)
    ).distinct()
    shingles = F.array_distinct("sequence")
    return valid_templates.select(
        F.xxhash64("license", "sequence").alias("template"),
        "license",
        shingles.alias("shingles"),
        F.pow(2, F.ceil(F.log2(F.size("sequence")))).cast("int").alias("scale"),
        F.ceil(F.round(F.size(shingles) * min_containment, 9)).alias("needed"),
    )


def _vocabulary(catalog: DataFrame) -> DataFrame:
    return (
        catalog.select(F.explode("shingles").alias("shingle"), "scale", "needed")
        .groupBy("shingle", "scale")
        .agg(F.min("needed").alias("needed"))
    )


def _build_sliding_windows(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build overlapping windows with their distinct shingles (`found`) and positions (`places`).

    Shingles that appear in no template of the same scale are dropped. This preserves containment,
    can only raise the similarity of a match, and keeps unrelated text out of the shuffle.
    """
    tokenized = texts.select(
        "doc_id", F.hash("text").alias("variant"), _words("text").alias("words")
    )
    ngrams = F.posexplode_outer(_word_ngrams(F.col("words"))).alias("at", "group")
    known_shingles = (
        tokenized.select("doc_id", "variant", ngrams)
        .select(
            "doc_id",
            "variant",
            "at",
            _ngram_to_shingle(F.col("group")).alias("shingle"),
        )
        .join(vocabulary, "shingle")
    )
    stride = F.ceil(F.col("scale") / 2)
    first_window = F.greatest(
        F.floor((F.col("at") - 2 * F.col("scale")) / stride) + 1, F.lit(0)
    )
    return (
        known_shingles.withColumn(
            "window", F.explode(F.sequence(first_window, F.floor(F.col("at") / stride)))
        )
        .groupBy("doc_id", "variant", "scale", "window")
        .agg(
            F.collect_set(F.struct("at", "shingle")).alias("places"),
            F.min("needed").alias("n"),
        )
        .withColumn("found", F.sort_array(F.array_distinct("places.shingle")))
        .filter(F.size("found") >= F.col("n"))
        .select("doc_id", "variant", "scale", "found", "places")
    )


def _lsh_band_keys(shingles_col: str, num_bands: int) -> Column:
    """Return one join key per LSH band, hashed from the scale, band index and MinHash values."""

    def band_keys(hashes: Column) -> Column:
        def minhash(band: Column, row: int) -> Column:
            return F.array_min(
                F.transform(hashes, lambda h: F.xxhash64(h, band, F.lit(row)))
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(num_bands)),
            lambda band: F.xxhash64(
                "scale", band, *(minhash(band, row) for row in range(ROWS_PER_BAND))
            ),
        )

    return bind_once(
        F.transform(shingles_col, lambda shingle: F.xxhash64(shingle)), band_keys
    )


def _match_templates(
    windows: DataFrame, catalog: DataFrame, num_bands: int
) -> DataFrame:
    """Retrieve and verify candidates once per distinct window, as notices are often duplicated."""
    distinct_windows = windows.select("scale", "found").distinct()
    distinct_windows = distinct_windows.withColumn(
        "content", F.xxhash64("scale", "found")
    )
    window_keys = distinct_windows.select(
        "content", F.explode(_lsh_band_keys("found", num_bands)).alias("key")
    )
    template_keys = catalog.select(
        "template", F.explode(_lsh_band_keys("shingles", num_bands)).alias("key")
    )
    candidates = (
        window_keys.join(template_keys, "key").select("content", "template").distinct()
    )
    return (
        candidates.join(distinct_windows, "content")
        .join(catalog.drop("scale"), "template")
        .withColumn("shared", F.array_intersect("found", "shingles"))
        .filter(F.size("shared") >= F.col("needed"))
        .withColumn("size", F.size("shingles"))
        .select("scale", "found", "template", "license", "shared", "size", "needed")
    )


def _trim_to_minimal_span(occurrences: Column) -> Column:
    """Trim duplicate shingles from both ends of sorted occurrences, to span a single copy."""

    def trim_trailing_duplicates(span: Column) -> Column:
        last_distinct = F.try_element_at(F.array_distinct(span["shingle"]), F.lit(-1))
        return F.slice(
            span, 1, F.array_position(span["shingle"], last_distinct).cast("int")
        )

    return F.reverse(
        bind_once(
            F.reverse(bind_once(occurrences, trim_trailing_duplicates)),
            trim_trailing_duplicates,
        )
    )


def _build_match(window: Column, occurrences: Column) -> Column:
    """Build a match struct from shingle occurrences. Matches sort by best fit, then by length."""

    def to_match_struct(span: Column) -> Column:
        num_shared = F.size(F.array_distinct(span["shingle"]))
        start = F.array_min(span["at"])
        end = F.array_max(span["at"]) + SHINGLE_WORDS
        return F.struct(
            # Missing minus matched shingles, so a long clause outranks its own prefix.
            (window["size"] - 2 * num_shared).alias("misfit"),
            (end - start).alias("length"),
            start.alias("start"),
            end.alias("end"),
            window["license"].alias("license"),
            (num_shared / window["size"]).alias("containment"),
            window["template"].alias("template"),
            (num_shared >= window["needed"]).alias("suffices"),
        )

    return bind_once(_trim_to_minimal_span(occurrences), to_match_struct)


def _resolve_overlaps(candidates: Column) -> Column:
    """Greedily accept sorted candidates, rescoring each on the words no better match covers."""

    def is_span_available(
        accepted: Column, match: Column, start: Column, end: Column
    ) -> Column:
        def conflicts_with(other: Column) -> Column:
            outranks = (other.misfit < match.misfit) | (
                other.template == match.template
            ) & (other < match)
            return (other.start < end) & (start < other.end) & outranks

        return ~F.exists(accepted, conflicts_with)

    def filter_valid(accepted: Column, matches: Column) -> Column:
        return F.filter(
            matches,
            lambda m: m.suffices & is_span_available(accepted, m, m.start, m.end),
        )

    def merge_candidate(accepted: Column, candidate: Column) -> Column:
        remaining = F.filter(
            candidate.window.places,
            lambda x: is_span_available(
                accepted, candidate.match, x.at, x.at + SHINGLE_WORDS
            ),
        )
        return F.array_union(
            accepted,
            filter_valid(accepted, F.array(_build_match(candidate.window, remaining))),
        )

    empty_matches = F.filter(
        F.array(F.get(candidates, 0)["match"]), lambda _: F.lit(False)
    )
    return F.aggregate(
        candidates, empty_matches, merge_candidate, lambda acc: filter_valid(acc, acc)
    )


def _select_best_matches(matched_windows: DataFrame) -> DataFrame:
    """Resolve overlapping matches, then keep the best match per document and template."""
    occurrences = F.filter("places", lambda x: F.array_contains("shared", x["shingle"]))
    window = F.struct(
        "template",
        "license",
        "size",
        "needed",
        F.sort_array(occurrences).alias("places"),
    )
    candidate = F.struct(
        _build_match(F.col("window"), F.col("window.places")).alias("match"), "window"
    )
    output_match = F.col("match").dropFields("misfit", "length", "template", "suffices")
    return (
        matched_windows.select("doc_id", "variant", window.alias("window"))
        .select("doc_id", "variant", candidate.alias("rival"))
        .groupBy("doc_id", "variant")
        .agg(F.sort_array(F.collect_set("rival")).alias("rivals"))
        .select("doc_id", F.explode(_resolve_overlaps(F.col("rivals"))).alias("match"))
        .groupBy("doc_id", "match.template")
        .agg(
            F.min_by(output_match, F.struct("match.misfit", output_match)).alias(
                "match"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
    )
