"""Detect benchmark contamination in training documents using only built-in DataFrame functions.

Benchmark items are much shorter than documents, so Jaccard similarity is a poor measure. We use
containment instead: the fraction of an item's shingles that occur in the document. As in LSH
Ensemble (Zhu et al., VLDB 2016), items are partitioned by size and the search is tuned per partition:

* An item's signature is its bottom-k MinHash: its k smallest shingle hashes. The partition's upper
  size bound determines k, so that a document meeting the threshold contains at least one sample
  with high probability.
* A document's signature is all its shingle hashes up to a cutoff: the largest sample among the
  partitions whose smallest item it is long enough to match. The signature grows with the document,
  so recall does not drop for long documents.

Pairs that share a sample become candidates, which are verified by exact shingle comparison.

Common phrases, such as "which of the following is", can occur in many items and many documents.
Their shingles are sampled last and looked up only for candidate pairs, which avoids a many-to-many
join explosion.

A verbatim passage also counts as contamination, however small a fraction of its item it is. The
same scan treats each passage as a short item requiring full containment, so one sample is enough.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daymart.llm.frames import broadcast_if_small, select_id_and_text
from daymart.operators.joins import skew_aware_join
from daymart.session import materialize

PASSAGE_WORDS = 13

# Partition p contains the items with more than 2 ** (p - 1) and at most 2 ** p shingles.
_PARTITIONS = 32


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    max_miss_rate: float = 1e-9,
    max_item_frequency: int = 16,
    passages: DataFrame | None = None,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose containment is at least ``threshold``.

    ``items`` has columns ``item_id`` and ``text``. Text is tokenized into lowercase runs of letters
    and digits, so matching ignores punctuation, spacing and case. The default threshold requires
    half of an item's shingles: a quote with a changed word or a missing line still matches, but a
    common phrase alone does not. The false negative probability is at most ``max_miss_rate`` for a
    pair at the threshold, and zero for a complete quote. A shingle that occurs in more than
    ``max_item_frequency`` items is treated as common, but still counts towards containment.

    ``passages`` accepts rows from ``item_passages``. A document that contains a passage verbatim is
    always paired with that row's item, even below the threshold.

    The result also includes ``n_shared``, the item's ``n_shingles``, and their ratio ``containment``.

    An item with fewer than ``shingle_words`` words forms a single shingle, which matches wherever
    those words occur consecutively. Texts that are null or have no words, and documents with a null
    id, never match. Rows with the same ``doc_id`` are treated as one document. Among items with the
    same ``item_id`` (including null), the one with the highest containment is reported. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    if passages is not None and shingle_words > PASSAGE_WORDS:
        raise ValueError(f"a passage holds no shingle of {shingle_words} words")
    min_containment = Fraction(threshold).limit_denominator(1_000_000)
    docs = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    item_shingles = materialize(
        _item_shingles(items, shingle_words, max_item_frequency)
    )
    shingles = _document_shingles(item_shingles, shingle_words)
    signatures = _build_item_signatures(item_shingles, min_containment, max_miss_rate)
    if passages is not None:
        passages = materialize(passages)
        signatures = signatures.unionByName(
            _build_passage_signatures(passages, item_shingles, shingle_words)
        )
    signatures = materialize(signatures)
    samples = signatures.select("item", explode("samples").alias("hash"))
    candidates = materialize(
        skew_aware_join(
            _document_samples(
                docs, signatures, shingles, shingle_words, min_containment
            ),
            broadcast_if_small(samples),
            ["hash"],
            "inner",
        )
        .select("doc_id", "item")
        .distinct()
    )
    passage_matches = None
    if passages is not None:
        is_passage = col("item").isNull()
        passage_matches = materialize(
            _find_passage_matches(
                docs, passages, candidates.filter(is_passage).select("doc_id")
            )
        )
        candidates = materialize(
            candidates.filter(~is_passage).union(passage_matches).distinct()
        )
    return _verify_candidates(
        docs,
        item_shingles,
        broadcast_if_small(candidates),
        passage_matches,
        shingles,
        min_containment,
    )


def item_passages(items: DataFrame) -> DataFrame:
    """Return one row per ``item`` and distinct ``passage`` of ``PASSAGE_WORDS`` consecutive words."""
    return (
        _tokenize_items(items)
        .filter(F.size("words") >= PASSAGE_WORDS)
        .select(
            "item", explode(array_distinct(_shingles(PASSAGE_WORDS))).alias("passage")
        )
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and maximum ``containment`` per input row.

    An item matches if its containment is at least ``threshold`` or the document contains any of its
    passages. ``n_items`` and ``containment`` are 0 for documents with no matches.
    """
    pairs = find_contamination(docs, items, threshold, passages=item_passages(items))
    match_stats = pairs.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return skew_aware_join(docs.select("doc_id"), match_stats, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, preserving all columns."""
    # One match is enough to drop a document, so keep one item per passage to limit join fan-out.
    passages = item_passages(items).groupBy("passage").agg(F.min("item").alias("item"))
    pairs = find_contamination(docs, items, threshold, passages=passages)
    contaminated_ids = materialize(pairs.select("doc_id").distinct())
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    return skew_aware_join(
        keyed_docs, broadcast_if_small(contaminated_ids), ["doc_id"], "left_anti"
    ).select("document.*")


def samples_needed(size: int, threshold: Fraction, max_miss_rate: float) -> int:
    """Return the number of samples required for an item with up to ``size`` shingles.

    Sampling is without replacement. The result is the smallest count for which a document with
    containment ``threshold`` misses every sample with probability at most ``max_miss_rate``.
    """
    max_missing = size * (1 - threshold)
    miss_probability = Fraction(1)
    n_samples = 0
    while miss_probability > max_miss_rate:
        miss_probability *= (
            (max_missing - n_samples) / (size - n_samples)
            if max_missing - n_samples >= 1
            else 0
        )
        n_samples += 1
    return n_samples


def _split_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(width: int, n_fields: int = 0) -> Column:
    """Build ``width``-word shingles from the ``words`` column, as null-padded structs.

    If ``n_fields`` exceeds ``width``, null fields are added to match the schema of wider shingles.
    """
    n_shingles = greatest(F.size("words") - width + 1, lit(1))
    shifted = (
        F.slice("words", shift + 1, n_shingles).alias(f"word_{shift}")
        for shift in range(width)
    )
    empty_array = array().cast("array<string>")
    padding = (empty_array.alias(f"word_{shift}") for shift in range(width, n_fields))
    return arrays_zip(*shifted, *padding)


def _document_shingles(wanted: DataFrame, width: int) -> Column:
    """Shingle the ``words`` column at ``width``, and at the length of every shorter item."""
    lengths = wanted.select(F.size(array_compact(array("shingle.*")))).distinct()
    short_lengths = sorted(length for (length,) in lengths.collect() if length < width)
    shingle_arrays = [_shingles(length, width) for length in (*short_lengths, width)]
    return concat(*shingle_arrays) if short_lengths else shingle_arrays[0]


def _tokenize_items(items: DataFrame) -> DataFrame:
    return (
        items.select("item_id", _split_words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item", xxhash64("item_id", "words"))
    )


def _item_shingles(items: DataFrame, width: int, max_item_frequency: int) -> DataFrame:
    """Return the distinct shingles of each item.

    ``holders`` is the number of items containing a common shingle, and null for all other shingles.
    """
    shingles = (
        _tokenize_items(items)
        .select("item", "item_id", array_distinct(_shingles(width)).alias("shingles"))
        .withColumn("n_shingles", F.size("shingles").cast("long"))
        .select(
            "item", "item_id", "n_shingles", explode_outer("shingles").alias("shingle")
        )
        .withColumn("hash", xxhash64("shingle"))
    )
    item_counts = shingles.groupBy("hash").agg(count("*").alias("holders"))
    return skew_aware_join(
        shingles, item_counts.filter(col("holders") > max_item_frequency), ["hash"]
    )


def _build_item_signatures(
    wanted: DataFrame, threshold: Fraction, max_miss_rate: float
) -> DataFrame:
    """Compute the size ``partition`` and MinHash ``samples`` of each item.

    An item with common shingles samples from a smaller pool, so it needs more samples than its
    partition's default. The count is capped at one more than the number of shingles a match may
    lack, which rules out false negatives. Any shortfall is filled with the rarest common shingles.
    """
    size, n_rare = col("n_shingles"), col("n_own")
    samples_by_partition = lit(
        [samples_needed(1 << p, threshold, max_miss_rate) for p in range(_PARTITIONS)]
    )
    max_missing = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    n_rare_samples = when(
        n_rare > max_missing, ceil(log(lit(max_miss_rate)) / log(max_missing / n_rare))
    )
    n_samples = when(n_rare == size, samples_by_partition[col("partition")]).otherwise(
        least(n_rare_samples, max_missing + 1)
    )
    return (
        wanted.groupBy("item", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "hash")))["hash"].alias("hashes"),
            count_if(col("holders").isNull()).alias("n_own"),
        )
        .withColumn("partition", ceil(log2(size)).cast("int"))
        .select(
            "item",
            size,
            "partition",
            F.slice("hashes", 1, n_samples.cast("int")).alias("samples"),
        )
    )


def _build_passage_signatures(
    passages: DataFrame, wanted: DataFrame, width: int
) -> DataFrame:
    """Build one-sample passage signatures with a null ``item``, preferring rare shingles."""
    n_shingles = PASSAGE_WORDS - width + 1
    shingles = (
        passages.select("passage", array("passage.*").alias("words"))
        .select("passage", explode(_shingles(width)).alias("shingle"))
        .select("passage", xxhash64("shingle").alias("hash"))
    )
    common_hashes = (
        wanted.filter(col("holders").isNotNull()).select("hash", "holders").distinct()
    )
    return (
        skew_aware_join(shingles, common_hashes, ["hash"])
        .groupBy("passage")
        .agg(F.min(struct("holders", "hash"))["hash"].alias("hash"))
        .select(
            lit(None).cast("long").alias("item"),
            lit(n_shingles).alias("n_shingles"),
            lit((n_shingles - 1).bit_length()).alias("partition"),
            array("hash").alias("samples"),
        )
        .distinct()
    )


def _document_samples(
    docs: DataFrame,
    signatures: DataFrame,
    shingles: Column,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    partition_stats = signatures.groupBy("partition").agg(
        F.min("n_shingles"), F.max(array_max("samples"))
    )
    doc_size = greatest(F.size("words") - width + 1, lit(1)).cast("long")
    hash_cutoff = lit(None).cast("long")
    for _, min_item_size, max_sample_hash in sorted(partition_stats.collect()):
        is_long_enough = (
            doc_size * threshold.denominator >= min_item_size * threshold.numerator
        )
        hash_cutoff = greatest(hash_cutoff, when(is_long_enough, lit(max_sample_hash)))
    return (
        docs.select("doc_id", _split_words().alias("words"))
        .select("doc_id", hash_cutoff.alias("ceiling"), shingles.alias("shingles"))
        .select("doc_id", "ceiling", explode_outer("shingles").alias("shingle"))
        .select("doc_id", "ceiling", xxhash64("shingle").alias("hash"))
        .filter(col("hash") <= col("ceiling"))
    )


def _find_passage_matches(
    docs: DataFrame, passages: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Pair each candidate ``doc_id`` with every ``item`` it shares a verbatim passage with."""
    doc_passages = (
        skew_aware_join(
            docs, broadcast_if_small(candidate_ids), ["doc_id"], "left_semi"
        )
        .select("doc_id", _split_words().alias("words"))
        .select("doc_id", explode_outer(_shingles(PASSAGE_WORDS)).alias("passage"))
        .withColumn("hash", xxhash64("passage"))
    )
    hashes = broadcast_if_small(passages.select(xxhash64("passage").alias("hash")))
    matches = (
        skew_aware_join(doc_passages, hashes, ["hash"], "left_semi")
        .drop("hash")
        .distinct()
    )
    return (
        skew_aware_join(matches, passages, ["passage"], "inner")
        .select("doc_id", "item")
        .distinct()
    )


def _shared_shingles(
    docs: DataFrame, wanted: DataFrame, candidates: DataFrame, shingles: Column
) -> DataFrame:
    """Return one row per shingle shared by the document and item of each candidate pair."""
    doc_shingles = (
        skew_aware_join(docs, candidates.select("doc_id"), ["doc_id"], "left_semi")
        .select("doc_id", _split_words().alias("words"))
        .select("doc_id", explode_outer(shingles).alias("shingle"))
        .withColumn("hash", xxhash64("shingle"))
    )
    hashes = broadcast_if_small(wanted.select("hash"))
    matches = materialize(
        skew_aware_join(doc_shingles, hashes, ["hash"], "left_semi")
        .drop("hash")
        .distinct()
    )
    is_common = col("holders").isNotNull()
    rare_shingles = skew_aware_join(
        matches, wanted.filter(~is_common), ["shingle"], "inner"
    )
    common_shingles = skew_aware_join(
        candidates, wanted.filter(is_common), ["item"], "inner"
    )
    return skew_aware_join(
        rare_shingles, candidates, ["doc_id", "item"], "left_semi"
    ).unionByName(
        skew_aware_join(common_shingles, matches, ["doc_id", "shingle"], "left_semi")
    )


def _verify_candidates(
    docs: DataFrame,
    wanted: DataFrame,
    candidates: DataFrame,
    passage_matches: DataFrame | None,
    shingles: Column,
    threshold: Fraction,
) -> DataFrame:
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    is_match = (
        col("n_shared") * threshold.denominator
        >= col("n_shingles") * threshold.numerator
    )
    pairs = (
        _shared_shingles(docs, wanted, candidates, shingles)
        .groupBy("doc_id", "item", "item_id", "n_shingles")
        .agg(count("*").alias("n_shared"))
    )
    if passage_matches is not None:
        pairs = skew_aware_join(
            pairs, passage_matches.withColumn("quoted", lit(True)), ["doc_id", "item"]
        )
        is_match |= col("quoted").isNotNull()
    return (
        pairs.filter(is_match)
        .groupBy("doc_id", "item_id")
        .agg(F.max(struct(containment, "n_shared", "n_shingles")).alias("best"))
        .select(
            "doc_id", "item_id", "best.n_shared", "best.n_shingles", "best.containment"
        )
    )
