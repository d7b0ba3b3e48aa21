"""Detect benchmark contamination in documents using only built-in Spark functions.

Each document window with the length of a benchmark item gets a SimHash fingerprint (Charikar, 2002) of its
weighted shingles. Candidates are found by multi-index hashing (Norouzi et al., 2012): fingerprints are split
into blocks, and each item is indexed under every value within a few bits of one of its blocks. By the
pigeonhole principle, a window then joins with every item of its size within the Hamming radius. Candidate
pairs are verified by comparing their shingles. The radius is derived from the similarity threshold and the
accepted false negative rate.

Windows that share too few shingles with benchmark items of their size cannot pass verification, so they are
pruned before fingerprinting. A clean document therefore costs one hash and one lookup per word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from math import acos, comb, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.columns import evaluate_once
from closequarters.llm.documents import select_key_and_text, row_key, drop_rows_by_key
from closequarters.sources.workspace import stage

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weight of a shingle found in at most one item. It decreases by one each time the shingle's item count doubles.
MAX_WEIGHT = 4
WEIGHTS = range(1, MAX_WEIGHT + 1)
# SimHash weight for each shingle weight. These scale with the square root of the shingle weight, so the cosine
# that SimHash estimates tracks the similarity even when the shared shingles have low weights.
SIMHASH_WEIGHTS = (7, 10, 12, 14)
FALSE_NEGATIVE_RATE = 1e-4
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class HammingBlocks:
    """Splits a 64-bit fingerprint into ``count`` blocks, allowing up to ``errors`` bit flips in a matching block."""

    count: int = 6
    errors: int = 2

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = FALSE_NEGATIVE_RATE
    ) -> "HammingBlocks":
        """Choose blocks that miss a pair of this similarity with probability at most ``false_negative_rate``."""
        radius = next(
            radius
            for radius in range(65)
            if _probability_beyond_radius(radius, similarity) <= false_negative_rate
        )
        errors = min(radius // cls.count, cls.errors)
        return cls(radius // (errors + 1) + 1, errors)

    @property
    def radius(self) -> int:
        return self.count * (self.errors + 1) - 1

    def masks(self) -> list[int]:
        return [_bit_mask(block) for block in self._blocks()]

    def allowed_errors(self) -> list[tuple[int, int]]:
        """Return a (block mask, flip mask) pair for every allowed set of bit flips in each block."""
        return [
            (_bit_mask(block), _bit_mask(flipped))
            for block in self._blocks()
            for num_flips in range(self.errors + 1)
            for flipped in combinations(block, num_flips)
        ]

    def _blocks(self) -> list[range]:
        return [
            range(*bounds)
            for bounds in pairwise(
                64 * block // self.count for block in range(self.count + 1)
            )
        ]


def _probability_beyond_radius(radius: int, similarity: float) -> float:
    """Return the probability that the Hamming distance of a pair with this similarity exceeds ``radius``.

    Each bit differs with probability angle / pi. Assumes the texts have no repeated shingles.
    """
    scales = [
        simhash_weight**2 / weight
        for simhash_weight, weight in zip(SIMHASH_WEIGHTS, WEIGHTS)
    ]
    cosine = similarity / (similarity + (1 - similarity) * max(scales) / min(scales))
    flip_prob = acos(min(cosine, 1)) / pi
    return sum(
        comb(64, bits) * flip_prob**bits * (1 - flip_prob) ** (64 - bits)
        for bits in range(radius + 1, 65)
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    blocks: HammingBlocks | None = None,
) -> DataFrame:
    """Return the best matching window for each document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Text is tokenized into lowercase runs of letters and digits, so punctuation does not affect matching. A
    window matches if its fingerprint is within the Hamming radius and its weighted Dice coefficient (twice
    the shared shingle weight over the combined weight) is at least ``similarity``. The output columns are
    ``doc_id``, ``item_id``, ``similarity``, ``first_word`` (zero-based), ``n_words`` and ``row_key``. With the
    default ``blocks``, a window exactly at the threshold is missed with probability at most ``FALSE_NEGATIVE_RATE``.

    Documents and items that are null or shorter than a shingle never match. IDs may be null or non-unique
    because each text is evaluated independently. Duplicate rows in either table produce a single match.
    """
    blocks = blocks or HammingBlocks.for_similarity(similarity)
    items, weights, min_weight_by_size, num_shingles = _prepare_benchmark(
        benchmark, shingle_words
    )
    passages = stage(
        _find_candidate_passages(
            docs,
            _broadcast_if_small(weights, num_shingles),
            min_weight_by_size,
            similarity,
            shingle_words,
        )
    )
    distinct_passages = stage(passages.drop("row_key", "offset").distinct())
    windows = _fingerprint_windows(
        distinct_passages, min_weight_by_size, similarity, shingle_words
    )
    candidates = hamming_join(
        windows, items.select("item", "size", "fingerprint"), blocks
    )

    window_shingles = _build_shingles(
        F.slice("words", F.col("start") + 1, F.col("length") + shingle_words - 1),
        shingle_words,
    )
    shared_weight = sum(
        weight * F.size(F.array_intersect("window", F.col("by_weight")[weight - 1]))
        for weight in WEIGHTS
    )
    verified = (
        candidates.join(distinct_passages, "passage")
        .select(
            "passage",
            "item",
            "start",
            "length",
            "weight",
            evaluate_once(ordered=F.sort_array(window_shingles)),
        )
        .select(
            "*", evaluate_once(window=F.transform("ordered", _tag_sorted_occurrence))
        )
        .join(
            _broadcast_if_small(
                items.select("item", "item_id", "item_weight", "by_weight"),
                num_shingles,
            ),
            "item",
        )
        .select(
            "*",
            evaluate_once(
                similarity=2 * shared_weight / (F.col("weight") + F.col("item_weight"))
            ),
        )
        .filter(F.col("similarity") >= similarity)
    )
    best_windows = stage(_select_best_windows(verified, "passage"))
    doc_matches = passages.join(best_windows, "passage").withColumn(
        "start", F.col("start") + F.col("offset")
    )
    n_words = (F.col("length") + shingle_words - 1).alias("n_words")
    return _select_best_windows(doc_matches, "row_key").select(
        "row_key.doc_id",
        "item_id",
        "similarity",
        F.col("start").alias("first_word"),
        n_words,
        "row_key",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8
) -> DataFrame:
    """Flag documents that contain a benchmark item.

    Each input row gets ``doc_id``, ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``similarity``.
    """
    match_summary = (
        find_benchmark_matches(docs, benchmark, similarity)
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct("similarity", "item_id")).alias("best"),
        )
    )
    return (
        docs.select(row_key())
        .join(match_summary, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns."""
    return drop_rows_by_key(
        docs,
        stage(find_benchmark_matches(docs, benchmark, similarity).select("row_key")),
    )


def hamming_join(
    probes: DataFrame, indexed: DataFrame, blocks: HammingBlocks
) -> DataFrame:
    """Return all distinct row pairs with equal ``size`` and ``fingerprint`` values within the Hamming radius."""
    errors_sql = ", ".join(
        f"struct({mask}L as mask, {flipped}L as flipped)"
        for mask, flipped in blocks.allowed_errors()
    )
    neighbor_key = _block_key(
        F.col("other").bitwiseXOR(F.col("flipped")), F.col("mask")
    )
    index = (
        indexed.withColumnRenamed("fingerprint", "other")
        .select("*", F.expr(f"inline(array({errors_sql}))"))
        .withColumn("block_key", neighbor_key)
        .drop("size", "mask", "flipped")
    )
    probe_keys = F.array(
        *(
            _block_key(F.col("fingerprint"), F.lit(mask).cast("bigint"))
            for mask in blocks.masks()
        )
    )
    return (
        probes.withColumn("block_key", F.explode(probe_keys))
        .join(
            _broadcast_if_small(index, indexed.count() * len(blocks.allowed_errors())),
            "block_key",
        )
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
            <= blocks.radius
        )
        .drop("block_key", "fingerprint", "other")
        .distinct()
    )


def _block_key(fingerprint: Column, mask: Column) -> Column:
    return F.xxhash64(F.col("size").cast("bigint"), mask, fingerprint.bitwiseAND(mask))


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


class PackedCounters:
    """Packs SimHash's 64 per-bit weight counters into fixed-width lanes, several per 64-bit integer.

    Methods accept and return SQL expression strings.
    """

    def __init__(self, max_shingles: int, max_weight: int = MAX_WEIGHT) -> None:
        """Choose a lane width so that a sum over ``2 * max_shingles`` shingles never reaches a lane's top bit."""
        self._bits = 16 if max_shingles * max_weight < 1 << 14 else 32
        self._ones = f"{_bit_mask(range(0, 64, self._bits))}L"
        self.names = [f"lanes{shift}" for shift in range(self._bits)]

    def terms(self, shingle_hash: str, weight: str) -> dict[str, str]:
        """Return a shingle's contribution to each packed counter."""
        lane_bits = (
            f"(shiftright({shingle_hash}, {shift}) & {self._ones})"
            for shift in range(self._bits)
        )
        return {name: f"{weight} * {bits}" for name, bits in zip(self.names, lane_bits)}

    def fingerprint(self, sums: Sequence[str], total_weight: str) -> str:
        """Build the fingerprint expression, setting each bit whose sum exceeds half of ``total_weight``.

        The bias makes a lane carry into its flag bit in exactly that case.
        """
        flag_bit = self._bits - 2
        bias = f"({(1 << flag_bit) - 1} - shiftright({total_weight}, 1)) * {self._ones}"
        flags = (
            f"shiftright({packed_sum} + {bias}, {flag_bit}) & {self._ones}"
            for packed_sum in sums
        )
        return " | ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(flags)
        )


def _prepare_benchmark(
    benchmark: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame, dict[int, int], int]:
    """Return the fingerprinted items, shingle weights, minimum item weight per size, and total shingle count.

    An item's size is its number of shingles.
    """
    tokenized = (
        benchmark.select("item_id", _extract_words("text").alias("words"))
        .filter(F.size("words") >= shingle_words)
        .distinct()
    )
    item_columns = evaluate_once(
        item=F.xxhash64("item_id", "words"), size=F.size("words") - shingle_words + 1
    )
    exploded = tokenized.select("*", item_columns).withColumn(
        "place", F.explode(_shingle_positions(shingle_words))
    )
    shingle = F.array_join(
        F.slice("words", F.col("place") + 1, shingle_words), " "
    ).alias("shingle")
    shingle_hash = _hash_shingle_at(F.col("place"), shingle_words).alias("hash")
    shingle_counts = stage(
        exploded.groupBy("item", "item_id", "size", shingle, shingle_hash).count()
    )
    weights = shingle_counts.groupBy("hash").agg(
        F.greatest(MAX_WEIGHT + 1 - F.length(F.bin(F.count("*"))), F.lit(1)).alias(
            "weight"
        ),
        F.min("size").alias("least_size"),
        F.max("size").alias("most_size"),
    )

    weighted_shingles = shingle_counts.join(weights, "hash").withColumn(
        "vote", _simhash_weight(F.col("weight"))
    )
    grouped_by_item = weighted_shingles.groupBy("item", "item_id", "size")
    item_weight = F.expr("sum(count * weight) as item_weight")
    # Safe to collect: there are fewer than sqrt(2 * benchmark word count) distinct sizes.
    size_stats = (
        grouped_by_item.agg(item_weight)
        .groupBy("size")
        .agg(F.min("item_weight"), F.sum("size"))
        .collect()
    )
    min_weight_by_size = {size: min_weight for size, min_weight, _ in size_stats} or {
        1: 1
    }
    counters = PackedCounters(max(min_weight_by_size), max(SIMHASH_WEIGHTS))
    terms = {"votes": "count * vote"} | counters.terms("hash", "count * vote")
    sums = [F.expr(f"sum({term}) as {name}") for name, term in terms.items()]
    occurrences = F.transform(
        F.sequence(F.lit(0), F.col("count") - 1),
        lambda occurrence: _tag_occurrence(F.col("shingle"), occurrence),
    )
    by_weight = F.array(
        *(
            F.flatten(F.collect_list(F.when(F.col("weight") == weight, occurrences)))
            for weight in WEIGHTS
        )
    )
    items = grouped_by_item.agg(item_weight, *sums, by_weight.alias("by_weight"))
    items = items.withColumn(
        "fingerprint", F.expr(counters.fingerprint(counters.names, "votes"))
    ).drop(*terms)
    return (
        stage(items),
        weights,
        min_weight_by_size,
        sum(total for *_, total in size_stats),
    )


def _find_candidate_passages(
    docs: DataFrame,
    weights: DataFrame,
    min_weight_by_size: dict[int, int],
    similarity: float,
    shingle_words: int,
) -> DataFrame:
    """Return the document passages with enough benchmark shingles to possibly match an item.

    Passages are twice as long as the longest item and overlap by half, so every window starts in the first
    half of a passage. The ``weights`` column holds 0 for shingles absent from the benchmark, and ``sizes``
    holds the size range of the items containing any of the remaining shingles.
    """
    stride = max(min_weight_by_size)
    texts = select_key_and_text(docs)
    hits = (
        texts.select(
            evaluate_once(row_key=F.col("row_key"), words=_extract_words("text"))
        )
        .withColumn("place", F.explode(_shingle_positions(shingle_words)))
        .select(
            "row_key",
            "place",
            _hash_shingle_at(F.col("place"), shingle_words).alias("hash"),
        )
        .join(weights, "hash")
    )
    aligned_offset = F.col("place") - F.col("place") % stride
    min_shared_weight = (
        min(min_weight_by_size.values()) * similarity / (2 - similarity) - 1e-9
    )
    passages = (
        hits.withColumn(
            "offset", F.explode(F.array(aligned_offset - stride, aligned_offset))
        )
        .filter("offset >= 0")
        .groupBy("row_key", "offset")
        .agg(
            F.collect_set(
                F.struct((F.col("place") - F.col("offset")).alias("place"), "weight")
            ).alias("hits"),
            F.struct(
                F.min("least_size").alias("least"), F.max("most_size").alias("most")
            ).alias("sizes"),
        )
        .filter(
            F.aggregate("hits.weight", F.lit(0), lambda total, weight: total + weight)
            >= min_shared_weight
        )
        .groupBy("row_key")
        .agg(
            F.collect_list(
                F.struct("offset", "sizes", F.map_from_entries("hits").alias("hits"))
            ).alias("stretches")
        )
    )
    shingle_weights = F.transform(
        _shingle_positions(shingle_words),
        lambda place: F.coalesce(F.col("hits")[place], F.lit(0)),
    )
    return (
        texts.join(passages, "row_key")
        .select("row_key", "stretches", evaluate_once(all_words=_extract_words("text")))
        .select("row_key", "all_words", F.inline("stretches"))
        .withColumn(
            "words",
            F.slice("all_words", F.col("offset") + 1, 2 * stride + shingle_words - 2),
        )
        .withColumns(
            {
                "passage": F.unhex(F.sha2(F.array_join("words", " "), 256)),
                "weights": shingle_weights,
            }
        )
        .select("row_key", "offset", "passage", "words", "weights", "sizes")
    )


def _fingerprint_windows(
    passages: DataFrame,
    min_weight_by_size: dict[int, int],
    similarity: float,
    shingle_words: int,
) -> DataFrame:
    """Fingerprint candidate windows using prefix sums. Windows at the end of a text may be shorter than ``size``."""
    counters = PackedCounters(max(min_weight_by_size), max(SIMHASH_WEIGHTS))
    shingles = F.transform(
        "weights",
        lambda matched_weight, place: F.struct(
            matched_weight.alias("known"),
            F.when(matched_weight > 0, matched_weight)
            .otherwise(MAX_WEIGHT)
            .alias("weight"),
            F.when(matched_weight > 0, _simhash_weight(matched_weight))
            .otherwise(SIMHASH_WEIGHTS[-1])
            .alias("vote"),
            _hash_shingle_at(place, shingle_words).alias("hash"),
        ),
    )
    terms = {
        "known": "one.known",
        "weight": "one.weight",
        "votes": "one.vote",
    } | counters.terms("one.hash", "one.vote")
    initial_sql = ", ".join(f"0L as {name}" for name in terms)
    update_sql = ", ".join(
        f"before.{name} + {term} as {name}" for name, term in terms.items()
    )
    prefix_sums_sql = (
        f"aggregate(shingles, array(struct({initial_sql})), "
        f"(sums, one) -> concat(sums, transform(slice(sums, -1, 1), before -> struct({update_sql}))))"
    )
    matched_weight, weight, simhash_weight, *sums = (
        f"(at_stop.{name} - at_start.{name})" for name in terms
    )
    sizes_sql = ", ".join(
        f"struct({size} as size, {min_weight}L as lightest)"
        for size, min_weight in min_weight_by_size.items()
    )
    return (
        passages.select("passage", "sizes", shingles.alias("shingles"))
        .select("passage", "sizes", evaluate_once(sums=F.expr(prefix_sums_sql)))
        .selectExpr("*", f"inline(array({sizes_sql}))")
        .filter("size between sizes.least and sizes.most")
        .selectExpr(
            "*",
            f"explode(sequence(0, least({max(min_weight_by_size)}, size(sums) - 1) - 1)) as start",
        )
        .selectExpr("*", "least(size, size(sums) - 1 - start) as length")
        .selectExpr("*", "sums[start] as at_start", "sums[start + length] as at_stop")
        .filter(F.expr(f"2 * {matched_weight} / ({weight} + lightest)") >= similarity)
        .selectExpr(
            "passage",
            "start",
            "size",
            "length",
            "at_start",
            "at_stop",
            f"{weight} as weight",
        )
        .withColumn("fingerprint", F.expr(counters.fingerprint(sums, simhash_weight)))
        .drop("at_start", "at_stop")
    )


def _select_best_windows(matches: DataFrame, group_key: str) -> DataFrame:
    """Select the most similar window per ``group_key`` and item, breaking ties by earliest start."""
    best = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliness"), "start", "length")
    ).alias("best")
    return (
        matches.groupBy(group_key, "item_id")
        .agg(best)
        .select(group_key, "item_id", "best.*")
        .drop("earliness")
    )


def _simhash_weight(weight: Column) -> Column:
    return F.array(*map(F.lit, SIMHASH_WEIGHTS))[weight - 1]


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(WORD_PATTERN), 0)


def _shingle_positions(shingle_words: int) -> Column:
    """Return the start position of each shingle in the ``words`` column."""
    return F.when(
        F.size("words") >= shingle_words,
        F.sequence(F.lit(0), F.size("words") - shingle_words),
    )


def _hash_shingle_at(place: Column, shingle_words: int) -> Column:
    return F.xxhash64(
        *(F.col("words")[place + offset] for offset in range(shingle_words))
    )


def _build_shingles(words: Column, shingle_words: int) -> Column:
    num_shingles = F.size(words) - shingle_words + 1
    shifted = [
        F.slice(words, offset + 1, num_shingles) for offset in range(shingle_words)
    ]
    return reduce(
        lambda acc, next_words: F.zip_with(
            acc, next_words, lambda prefix, word: F.concat_ws(" ", prefix, word)
        ),
        shifted,
    )


def _tag_occurrence(shingle: Column, occurrence: Column) -> Column:
    """Append the occurrence number to a shingle so that set intersection counts duplicates."""
    return F.concat_ws("#", shingle, occurrence.cast("string"))


def _tag_sorted_occurrence(shingle: Column, place: Column) -> Column:
    is_repeat = F.get("ordered", place - 1) == shingle
    return _tag_occurrence(
        shingle,
        F.when(is_repeat, place + 1 - F.array_position("ordered", shingle)).otherwise(
            0
        ),
    )


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")
