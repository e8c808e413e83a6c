"""Detect license names, notices and full license texts in documents using only built-in Spark functions.

Document and template word shingles are split into overlapping windows. MinHash LSH over the windows (Broder, 1997)
retrieves candidate templates for each span of text. Candidates are then verified by containment: the fraction of
the template's shingles that occur around the candidate position.

A bitmap of template shingles filters out dissimilar windows, which is nearly all of them, before banding. Each
template is verified once per span regardless of how many of its windows collide there, and only texts with
candidates are read a second time. As a result, there is no limit on the length or number of templates.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    expr,
    from_json,
    getbit,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tablekeep.llm.documents import (
    KEY,
    join_on_doc_key,
    key_columns,
    positions,
    split_by_bitmap_filter,
    whole_text,
    words,
)
from tablekeep.llm.license_notices import Notice, built_in_notices
from tablekeep.operators.bloom import BloomFilter
from tablekeep.operators.joins import skew_join
from tablekeep.sources.parquet import MaterializedTable
from tablekeep.sources.scratch import materialize, snapshot

# SPDX identifiers and dotted versions are single tokens, while "GPLv3" splits into two.
WORD_PATTERN = (
    r"(?<=identifier: )[\w.-]*\w|[al]?gpl(?=v?\d)|[\p{L}\p{N}]++(?:\.\d+){0,3}"
)
VERSION_PATTERN = r"(?:^| )((?:version|v) ?\d[\d.]*)(?: |$)"
SHINGLE_WORDS = 2
MIN_CONTAINMENT = 0.8
RECALL = 0.999
# Each bitmap word has 32 slots with one bit per banding. A saturated bitmap only makes the prefilter less selective.
MAX_BITMAP_WORDS = 1 << 16
NOTICES_TYPE = "array<struct<license: string, family: string, text: string>>"


@dataclass(frozen=True)
class Banding:
    """LSH settings for templates of at least `shortest` shingles, with a window of `width` shingles every `stride`.

    Each band has `rows` MinHash values, so windows with Jaccard similarity s collide in it with probability s**rows.
    """

    shortest: int
    width: int
    stride: int
    rows: int
    verbatim: bool

    def least_shared(self, min_containment: float) -> int:
        """Return the minimum shingle overlap of the best window pair, regardless of which words were replaced."""
        if self.verbatim:
            return self.shortest

        def min_overlap(size: int) -> int:
            # This many disjoint text windows fit in the template; at least one loses no more shingles than average.
            num_windows = (size - self.stride + 1) // self.width
            return (
                self.width
                - math.floor(size * (1 - min_containment) + 1e-9) // num_windows
            )

        # Shingles not covered by a window have the largest effect on the shortest templates.
        return min(
            map(min_overlap, range(self.shortest, self.shortest + self.width**2))
        )

    def least_similarity(self, min_containment: float) -> float:
        overlap = self.least_shared(min_containment)
        return overlap / (self.width + min(self.shortest, self.width) - overlap)

    def bands(self, min_containment: float, recall: float) -> int:
        """Return the minimum number of bands for the best window pair to collide with probability `recall`."""
        miss_probability = 1 - self.least_similarity(min_containment) ** self.rows
        return (
            math.ceil(math.log(1 - recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )


# Short license names need narrow windows. Paragraphs use wide windows so common phrases do not produce candidates.
NARROW_BANDING = Banding(shortest=1, width=2, stride=1, rows=1, verbatim=True)
WIDE_BANDING = Banding(shortest=11, width=8, stride=4, rows=2, verbatim=False)


def build_template_table(
    spark: SparkSession, notices: Sequence[Notice] | None = None
) -> DataFrame:
    """Build a template table (`license`, `family`, `text`) from `notices`, defaulting to the built-in notices."""
    notices_json = json.dumps(
        [
            notice._asdict()
            for notice in (built_in_notices() if notices is None else notices)
        ]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(notices_json), NOTICES_TYPE))
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read one template per `<license>.txt` file. The family is the license name up to the first hyphen."""
    name = regexp_extract(col("_metadata.file_name"), r"(.*)\.txt", 1)
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return texts.select(name, substring_index(name, "-", 1), "value").toDF(
        *Notice._fields
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | Sequence[Notice] | None = None,
    min_containment: float = MIN_CONTAINMENT,
    recall: float = RECALL,
) -> DataFrame:
    """Add `license_matches`, an array of each detected `license` with its `containment` and `word` position.

    Matching ignores case and punctuation. Templates under twelve words are treated as names and must match verbatim.
    A longer template matches a span of about its own length that contains at least `min_containment` of its shingles
    and the first version it mentions. Such spans are retrieved with probability at least `recall`. A match inside
    a better-supported match from the same family is suppressed. The array is sorted by containment descending,
    then by name, and is empty for texts without a notice, including null or empty texts. Raises `ValueError` if a
    template has no license or fewer than two words.
    Texts are never truncated, duplicate rows get identical results, and empty input gives empty output.
    Other columns are preserved, including nulls, unless their names collide with an output column.
    """
    if not 0.7 <= min_containment <= 1 or not 0 < recall < 1:
        raise ValueError(
            "min_containment must be from 0.7 to 1, and recall between 0 and 1"
        )
    band_counts = {
        banding: banding.bands(min_containment, recall)
        for banding in (NARROW_BANDING, WIDE_BANDING)
    }
    template_table = _prepare_templates(
        templates
        if isinstance(templates, DataFrame)
        else build_template_table(docs.sparkSession, templates)
    )
    template_bands = _band_keys(
        _explode_windows(template_table.rows, lit(1)), band_counts
    )
    index = snapshot(template_bands.select("band_key", "template", "reach").distinct())
    texts = docs["doc_id", "text"]
    probes = _band_keys(
        _find_candidate_windows(texts, template_table, min_containment), band_counts
    ).select(*KEY, "at", "band_key")
    span_id = expr("at DIV (reach DIV 2 + 1)")
    location = struct("template", "reach", F.min("at").alias("word"))
    filtered_probes = BloomFilter.of(index.rows, ["band_key"], index.count).passing(
        probes, ["band_key"]
    )
    collisions = skew_join(filtered_probes, index.rows, ["band_key"])
    spans = collisions.groupBy(*KEY, "template", "reach", span_id).agg(
        location.alias("place")
    )
    candidates = materialize(
        spans.groupBy(*KEY).agg(collect_list("place").alias("places"))
    )
    verified = _verify_candidates(
        join_on_doc_key(
            split_by_bitmap_filter(texts, candidates)[1], candidates, "inner"
        ),
        template_table.rows,
    )
    joined = join_on_doc_key(
        docs, materialize(_best_matches(verified, min_containment))
    )
    return joined.withColumn("license_matches", coalesce("license_matches", array()))


def _select_by_banding(wide, narrow) -> Column:
    return when(col("wide"), wide).otherwise(narrow)


def _tokenize(rows: DataFrame) -> DataFrame:
    return rows.withColumn("words", words(lower(whole_text()), WORD_PATTERN)).drop(
        "text"
    )


def _shingles(combine: Callable[..., Column]) -> Column:
    """Build an array of shingles by applying `combine` to the words of each one."""
    starts = positions(F.size("words") - SHINGLE_WORDS + 1)
    return transform(
        starts,
        lambda start: combine(*(col("words")[start + k] for k in range(SHINGLE_WORDS))),
    )


def _join_with_spaces(*parts: Column | str) -> Column:
    return concat_ws(" ", *parts)


def _prepare_templates(templates: DataFrame) -> MaterializedTable:
    """Materialize each template's distinct shingles (`wanted`), required verbatim `phrase` and lookup `hashes`.

    Names must match in full, so it is enough to index their longest shingle, which is likely the rarest.
    """
    family = coalesce("family", "license").alias("family")
    shingled = _tokenize(templates.select("license", family, "text")).withColumn(
        "shingles", _shingles(_join_with_spaces)
    )
    with_sizes = shingled.withColumns(
        {
            "reach": F.size("shingles"),
            "wide": F.size("shingles") >= WIDE_BANDING.shortest,
        }
    )
    longest_hash = array_max(
        _shingles(lambda *parts: array(length(concat(*parts)), xxhash64(*parts)))
    )[1]
    normalized_text = array_join("words", " ")
    template_table = snapshot(
        with_sizes.select(
            monotonically_increasing_id().alias("template"),
            *("license", "family", "reach", "wide"),
            array_distinct("shingles").alias("wanted"),
            _select_by_banding(
                regexp_extract(normalized_text, VERSION_PATTERN, 1), normalized_text
            ).alias("phrase"),
            _select_by_banding(_shingles(xxhash64), array(longest_hash)).alias(
                "hashes"
            ),
        ),
        unusable=count_if((col("reach") == 0) | isnull("license")),
        shingles=F.sum(F.size("hashes")),
    )
    if template_table.figures["unusable"]:
        raise ValueError(
            f"every template needs a license and at least {SHINGLE_WORDS} words"
        )
    return template_table


def _explode_windows(rows: DataFrame, stride: Column) -> DataFrame:
    """Explode to one row per window, starting at shingle `at`. The last window may be partial, to cover all shingles."""
    count = F.size("hashes")
    stop = greatest(
        count - _select_by_banding(WIDE_BANDING.width, NARROW_BANDING.width) + stride,
        least(count, lit(1)),
    )
    return rows.withColumn("at", explode(positions(stop, stride)))


def _window_elements(array_col: str, banding: Banding) -> list[Column]:
    return [
        col(array_col)[least(col("at") + k, F.size(array_col) - 1)]
        for k in range(banding.width)
    ]


def _find_candidate_windows(
    texts: DataFrame, template_table: MaterializedTable, min_containment: float
) -> DataFrame:
    """Return the windows with enough hits in the template shingle bitmap to be the best window of a match."""
    size = min((template_table.figures["shingles"] or 0) // 4 + 1, MAX_BITMAP_WORDS)

    def word_index(value: Column) -> Column:
        return pmod(value, size).cast("int")

    def bit_offset(value: Column) -> Column:
        return 2 * shiftrightunsigned(value, 59).cast("int")

    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        bit_offset(col("value")) + col("wide").cast("int"),
    )
    template_hashes = template_table.rows.select(
        "wide", explode("hashes").alias("value")
    )
    bitmap_words = dict(
        template_hashes.groupBy(word_index(col("value")))
        .agg(bit_or(bit_mask))
        .collect()
    )
    bitmap = from_json(
        lit(json.dumps([bitmap_words.get(i, 0) for i in range(size)])), "array<bigint>"
    )
    flags = transform(
        "hashes",
        lambda value: call_function(
            "shiftright", bitmap[word_index(value)], bit_offset(value)
        ),
    )

    def has_enough_hits(banding: Banding) -> Column:
        hits = (
            getbit(flag, lit(int(banding is WIDE_BANDING)))
            for flag in _window_elements("marks", banding)
        )
        return sum(hits) >= banding.least_shared(min_containment)

    hashed = _tokenize(texts.select(*key_columns(), "text")).select(
        *KEY, _shingles(xxhash64).alias("hashes")
    )
    flagged = hashed.withColumn("marks", flags).withColumn(
        "wide", explode(lit([False, True]))
    )
    return _explode_windows(
        flagged, _select_by_banding(WIDE_BANDING.stride, NARROW_BANDING.stride)
    ).filter(_select_by_banding(*map(has_enough_hits, (WIDE_BANDING, NARROW_BANDING))))


def _band_keys(windows: DataFrame, band_counts: dict[Banding, int]) -> DataFrame:
    """Explode to one row per window and LSH band, adding `band_key`."""

    def hash_band(banding: Banding) -> Column:
        hashes = _window_elements("hashes", banding)
        seeds = [col("band") * banding.rows + row for row in range(banding.rows)]
        return xxhash64(
            *(
                least(*(xxhash64(value.bitwiseXOR(seed)) for value in hashes))
                for seed in seeds
            )
        )

    band_ids = _select_by_banding(
        lit(list(range(band_counts[WIDE_BANDING]))),
        lit(list(range(band_counts[NARROW_BANDING]))),
    )
    return windows.withColumn("band", explode(band_ids)).withColumn(
        "band_key",
        _select_by_banding(hash_band(WIDE_BANDING), hash_band(NARROW_BANDING)),
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best shingle overlap (`found`) and its position for each document and candidate template.

    Spans that lack the template's required phrase score 0.
    """
    position = col("word")
    template_size = col("reach")
    start = greatest(position - template_size, lit(0))
    context = F.slice(
        "words",
        start + 1,
        position
        - start
        + template_size
        + shiftright(template_size, 1)
        + WIDE_BANDING.width
        + SHINGLE_WORDS,
    )
    spans = _tokenize(candidates.select(*key_columns(), "text", "places")).select(
        *KEY, "words", inline("places")
    )
    joined = skew_join(
        spans.withColumn("words", context).drop("reach"),
        templates.drop("hashes"),
        ["template"],
    )
    empty = lit("")
    has_phrase = (col("phrase") == "") | _join_with_spaces(
        empty, "words", empty
    ).contains(_join_with_spaces(empty, "phrase", empty))
    overlap = when(
        has_phrase, F.size(array_intersect(_shingles(_join_with_spaces), "wanted"))
    ).otherwise(0)
    with_counts = joined.withColumns({"found": overlap, "total": F.size("wanted")})
    best = F.max(struct("found", (-position).alias("lead")))
    per_template = with_counts.groupBy(
        *KEY, "template", "license", "family", "reach", "wide", "total"
    )
    return per_template.agg(best["found"].alias("found"), (-best["lead"]).alias("word"))


def _best_matches(verified: DataFrame, min_containment: float) -> DataFrame:
    """Return the best match per license for each document.

    A match is suppressed if its midpoint lies within a match from the same family with higher `support`.
    """
    found = col("found")
    total = col("total")
    matches = col("matches")
    scored = verified.withColumns(
        {
            "containment": found / total,
            "support": 2 * found - total,
            "rank": -found / total,
        }
    )
    match_struct = struct(
        "rank", "license", "containment", "word", "family", "reach", "wide", "support"
    )

    def is_unsuppressed(match: Column) -> Column:
        def suppresses(other: Column) -> Column:
            covers = (match["word"] + match["reach"] / 2 - other["word"]).between(
                -WIDE_BANDING.width, other["reach"] + WIDE_BANDING.width
            )
            return (
                other["wide"]
                & (other["family"] == match["family"])
                & (other["support"] > match["support"])
                & covers
            )

        return ~exists(matches, suppresses)

    matched = scored.filter(col("containment") >= min_containment)
    per_doc = matched.groupBy(*KEY).agg(collect_list(match_struct).alias("matches"))
    per_doc = per_doc.withColumn(
        "matches", sort_array(F.filter(matches, is_unsuppressed))
    )
    deduplicated = F.filter(
        matches,
        lambda match, i: array_position(matches["license"], match["license"]) == i + 1,
    )
    projected = transform(
        deduplicated,
        lambda match: match.dropFields("rank", "family", "reach", "wide", "support"),
    )
    return per_doc.select(*KEY, projected.alias("license_matches"))
