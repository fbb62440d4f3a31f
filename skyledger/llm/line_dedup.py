"""Near-duplicate line removal using an exact set-similarity join.

The join is PPJoin (Xiao et al., 2008). With each line's words sorted by ascending frequency, two
similar lines must share a word in their prefixes (prefix filter), early enough in both
(positional filter), and have similar lengths (length filter). Two more exact filters prune false
positives: a parity signature (Sandes et al., 2020) and, for long lines, an extended prefix that
requires more shared words (Wang et al., 2012). Remaining candidates are verified on the actual
words.

A line only needs one earlier match. When many lines share a word (a hot token), each is first
compared with the earliest and the most repeated of them, which is usually the original. Lines
that match stop probing the index but remain available as matches for others. This avoids
all-pairs comparisons within large clusters of near duplicates.

Only built-in expressions are used; no Python runs on the executors.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import DOCUMENT_KEY, join_to_documents, document_key, wide_hash
from skyledger.operators.lookup import lookup_join
from skyledger.storage import default_settings, stage, stage_result

# Words are counted in hash buckets so the frequency table has a fixed size. Collisions
# overestimate a word's frequency, which costs time but never loses a match.
RARITY_BUCKETS = 1 << 18
# A prefix token is hot when this many lines of equal length share it. Affects performance only.
CROWD_LINES = 8
# A line's prefix must share one additional token for every this many words in the line.
WORDS_PER_EXTRA_MATCH = 48

_FREQUENCY_LEVELS_PER_DOUBLING = 2
# From this word count on, a 64-bit signature is not selective enough, so 64 more bits are added.
_LONG_LINE_WORDS = 72
# All of a cluster's tokens are hot, so its representative is indexed under the rarest few only.
_MODEL_TOKENS = 2
_BIT_MASKS = [1 << bit for bit in range(63)] + [-1 << 63]
_SKETCH_COLUMNS = ("line_id", "size", "signature", "half_signature")
_OTHER_WHITESPACE = "\t\v\f\r"
_HASHING_SETTINGS = {
    # Fit all buckets in the codegen hash map, the faster of the two maps a hash aggregate uses.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    # High-cardinality word hashes would only overflow the Parquet dictionary.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _JaccardThreshold:
    """Filter bounds for a Jaccard threshold of ``top / bottom``, in integer arithmetic."""

    top: int
    bottom: int

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length needed to find every similar line."""
        min_overlap = _ceil_div(size * self.top, self.bottom)
        return (size - min_overlap + _required_prefix_matches(size)).cast("int")

    def short_prefix_length(self, size: Column) -> Column:
        """Return the prefix length needed to find every similar line that is at least as long."""
        return (size - self.overlap(size, size) + _required_prefix_matches(size)).cast(
            "int"
        )

    def overlap(self, size: Column, other: Column) -> Column:
        return _ceil_div((size + other) * self.top, self.top + self.bottom)

    def allows_lengths(self, size: Column, other: Column) -> Column:
        return F.least(size, other) * self.bottom >= F.greatest(size, other) * self.top

    def allows_difference(
        self, diff_size: Column, size: Column, other: Column
    ) -> Column:
        return diff_size * (self.bottom + self.top) <= (size + other) * (
            self.bottom - self.top
        )


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from ``text`` every line that is similar to an earlier line in the corpus.

    Lines are split on line feeds and compared as sets of lowercased words, delimited by ASCII
    whitespace. Two lines are similar if their Jaccard index is at least ``threshold``. Lines are
    ordered by ``doc_id`` (nulls first), then by position in the document; the earlier line may
    itself have been removed. Adds ``n_lines``, the original number of non-blank lines, and
    ``n_removed``.

    Blank lines and null or empty texts are always preserved. Rows with the same id and text are
    treated as one document and get the same result. Other rows that share an id are ordered by a
    hash of their text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    find_retained = partial(
        _find_retained_lines, docs.select("doc_id", "text"), jaccard
    )
    return _rebuild_texts(docs, stage_result(docs.sparkSession, find_retained))


def _find_retained_lines(corpus: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return the line numbers of each document's retained non-blank lines as ``kept``."""
    spark = corpus.sparkSession
    with default_settings(spark, _HASHING_SETTINGS):
        lines = stage_result(spark, partial(_sketch_distinct_lines, corpus, jaccard))
    verify = partial(_verified, lines=lines, corpus=corpus, jaccard=jaccard)

    hot_matches = verify(_find_hot_token_pairs(lines, jaccard)).withColumn(
        "settled", F.lit(True)
    )
    flagged = lookup_join(lines, hot_matches, ["line_id"], "line_id").fillna(
        {"settled": False}
    )
    matches = verify(_find_candidate_pairs(flagged, jaccard)).withColumn(
        "matched", F.lit(True)
    )
    joined = lookup_join(
        flagged.filter(~F.col("settled")), matches, ["line_id"], "line_id"
    )
    retained = joined.filter(F.col("matched").isNull())
    return retained.groupBy(*DOCUMENT_KEY).agg(F.collect_list("line_no").alias("kept"))


def _split_normalized_lines(text: Column) -> Column:
    """Split text into lines with whitespace normalized to spaces, using a regex only if needed."""
    needs_regex = reduce(or_, (text.contains(char) for char in _OTHER_WHITESPACE))
    normalized = F.when(
        needs_regex, F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(text)
    return F.split(normalized, "\n")


def _explode_nonblank_lines(corpus: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its document key and line number."""
    lines = _split_normalized_lines(F.col("text"))
    keyed = corpus.select(*document_key(), "text")
    numbered = keyed.select(*DOCUMENT_KEY, F.posexplode(lines).alias("line_no", "line"))
    return numbered.filter(F.ltrim("line") != "")


def _words(line: Column) -> Column:
    return F.split(F.lower(line), " ")


def _hash_words(line: Column) -> Column:
    """Return the 64-bit hashes of a line's distinct words."""
    hashes = F.transform(_words(line), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(RARITY_BUCKETS - 1)


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def _required_prefix_matches(size: Column) -> Column:
    return _ceil_div(size, WORDS_PER_EXTRA_MATCH)


def _build_frequency_table(lines: DataFrame) -> Column:
    """Build an array of log-scaled word frequency levels, indexed by hash bucket.

    Returns a scalar subquery, because a literal this large would be printed in every copy of the
    query plan.
    """
    words = lines.select(F.explode(_words(F.col("line"))).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count()
    all_buckets = lines.sparkSession.range(RARITY_BUCKETS).select("id", F.lit(1))
    level = F.floor(F.log2(F.sum("count")) * _FREQUENCY_LEVELS_PER_DOUBLING)
    packed_level = (F.col("bucket") * 256 + level).alias("both")
    bucket_levels = counts.union(all_buckets).groupBy("bucket").agg(packed_level)
    sorted_by_bucket = F.sort_array(F.collect_list("both"))
    table = F.transform(sorted_by_bucket, lambda packed: F.shiftleft(packed % 256, 32))
    return stage(bucket_levels.agg(table.alias("rarity"))).scalar()


def _sketch_distinct_lines(corpus: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return the first occurrence of each distinct line, with its size, signatures and prefix.

    Line ids increase in corpus order. A token holds a word's frequency level in its high bits and
    the word's hash in its low bits, so tokens sort from rare to common.
    """
    nonblank = _explode_nonblank_lines(corpus)

    def to_token(word_hash: Column) -> Column:
        # Non-nullable tokens are sorted as primitives, without a comparator.
        level = F.coalesce(F.col("rarity")[_bucket(word_hash)], F.lit(0).cast("bigint"))
        return level.bitwiseOR(F.shiftrightunsigned(word_hash, 32))

    tokens = F.sort_array(F.transform(_hash_words(F.col("line")), to_token))
    size = F.size("tokens").cast("bigint")
    half_signature = F.when(
        size >= _LONG_LINE_WORDS, _parity_signature(_BIT_MASKS + [0] * len(_BIT_MASKS))
    )
    sketch = F.struct(
        *DOCUMENT_KEY,
        "line_no",
        size.alias("size"),
        _parity_signature(_BIT_MASKS).alias("signature"),
        half_signature.alias("half_signature"),
        F.slice("tokens", 1, jaccard.prefix_length(size)).alias("prefix"),
    )
    tokenized = nonblank.withColumn(
        "rarity", _build_frequency_table(nonblank)
    ).withColumn("tokens", tokens)
    sketches = tokenized.select(*wide_hash("line"), sketch.alias("line"))
    first_occurrences = sketches.groupBy("hash_1", "hash_2").agg(
        F.min("line").alias("line"), F.count("*").alias("copies")
    )
    ordered = first_occurrences.select("line.*", "copies").orderBy(
        *DOCUMENT_KEY, "line_no"
    )
    return ordered.withColumn("line_id", F.monotonically_increasing_id())


def _parity_signature(bits: list[int]) -> Column:
    """Compute an XOR signature of ``tokens``; each token's low bits select a mask from ``bits``."""
    masks = F.expr(f"array({', '.join(map(str, bits))})").cast("array<bigint>")

    def flip_bit(signature: Column, token: Column) -> Column:
        return signature.bitwiseXOR(masks[token.bitwiseAND(len(bits) - 1)])

    return F.aggregate("tokens", F.lit(0).cast("bigint"), flip_bit)


def _passes_sketch_filters(jaccard: _JaccardThreshold) -> Column:
    """Check whether a line and its ``other_`` counterpart pass the length and signature filters.

    Each differing signature bit implies a word that appears in only one of the lines. Long lines
    also carry a signature over half their words, so the two halves are counted separately.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    full_xor = F.col("signature").bitwiseXOR(F.col("other_signature"))
    half_xor = F.coalesce(
        F.col("half_signature").bitwiseXOR(F.col("other_half_signature")), F.lit(0)
    )
    min_diff = F.bit_count(half_xor) + F.bit_count(full_xor.bitwiseXOR(half_xor))
    return jaccard.allows_difference(
        min_diff, size, other_size
    ) & jaccard.allows_lengths(size, other_size)


def _build_inverted_index(
    lines: DataFrame, prefix: Column, *extra_columns: str
) -> DataFrame:
    """Build an inverted index with one row per token in each line's ``prefix``."""
    tokens = F.posexplode(prefix).alias("position", "token")
    return lines.select(*_SKETCH_COLUMNS, *extra_columns, tokens)


def _find_likely_near_duplicates(lines: DataFrame) -> DataFrame:
    """Return lines whose last two prefix tokens are shared by at least ``CROWD_LINES / 2`` lines.

    Words unique to a near duplicate are rare and sort first, so the prefixes within a cluster have
    few distinct endings.
    """
    tail_hash = F.xxhash64(
        *(F.try_element_at("prefix", F.lit(index)) for index in (-1, -2))
    )
    keyed = lines.withColumn("ending", tail_hash)
    frequent_tails = (
        keyed.groupBy("ending").count().filter(F.col("count") * 2 >= CROWD_LINES)
    )
    return lookup_join(
        keyed, frequent_tails.select("ending"), ["ending"], "line_id", "inner"
    )


def _find_hot_token_pairs(lines: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Pair each line with the earliest and most repeated lines for the hot tokens in its prefix."""
    postings = _build_inverted_index(
        _find_likely_near_duplicates(lines), F.col("prefix"), "copies"
    )
    token_groups = postings.groupBy("token", "size").agg(
        F.count("*").alias("members"),
        F.array(F.min("line_id"), F.max_by("line_id", "copies")).alias("models"),
    )
    hot_tokens = (
        token_groups.filter(F.col("members") >= CROWD_LINES)
        .select("token", F.explode(F.array_distinct("models")).alias("other_line_id"))
        .groupBy("other_line_id")
        .agg(
            F.slice(F.sort_array(F.collect_list("token")), 1, _MODEL_TOKENS).alias(
                "token"
            )
        )
    )
    sketches = _add_other_prefix(lines.select(*_SKETCH_COLUMNS))
    representatives = lookup_join(
        sketches, hot_tokens, ["other_line_id"], "other_line_id", "inner"
    )
    index = representatives.withColumn("token", F.explode("token"))
    joined = lookup_join(
        _build_inverted_index(lines, F.col("prefix")),
        index,
        ["token"],
        "line_id",
        "inner",
    )
    is_candidate = (F.col("line_id") > F.col("other_line_id")) & _passes_sketch_filters(
        jaccard
    )
    return joined.filter(is_candidate).select("line_id", "other_line_id").distinct()


def _find_candidate_pairs(lines: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Return pairs that pass all filters, skipping those whose later line is already ``settled``.

    Each unmatched line probes the index for shorter unmatched lines and earlier matched lines.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    probes = _build_inverted_index(lines.filter(~F.col("settled")), F.col("prefix"))
    short_prefix = F.slice("prefix", 1, jaccard.short_prefix_length(size))
    index_prefix = F.when(F.col("settled"), F.col("prefix")).otherwise(short_prefix)
    index = _add_other_prefix(_build_inverted_index(lines, index_prefix, "settled"))

    is_earlier = F.col("other_line_id") < F.col("line_id")
    is_eligible = F.when(
        F.col("other_settled") | (other_size == size), is_earlier
    ).otherwise(other_size < size)
    min_overlap = jaccard.overlap(size, other_size)
    min_matches = F.least(
        _required_prefix_matches(F.least(size, other_size)), min_overlap
    )
    remaining_words = F.least(
        size - F.col("position"), other_size - F.col("other_position")
    )
    join_condition = (
        (F.col("token") == F.col("other_token"))
        & _passes_sketch_filters(jaccard)
        & is_eligible
        & (remaining_words > min_overlap - min_matches)
    )
    joined = probes.join(index.hint("merge"), join_condition)
    match_counts = joined.groupBy(
        "line_id", "other_line_id", min_matches.alias("needed")
    ).count()
    return match_counts.filter(F.col("count") >= F.col("needed")).select(
        "line_id", "other_line_id"
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _verified(
    pairs: DataFrame, lines: DataFrame, corpus: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the later ``line_id`` of each pair whose actual word overlap meets the threshold."""
    pairs = stage(pairs)
    line_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("line_id")
    ).distinct()
    texts = stage(
        _lookup_line_texts(
            lookup_join(lines, line_ids, ["line_id"], "line_id", "inner"), corpus
        )
    )
    text_pairs = pairs.join(texts, "line_id").join(
        _add_other_prefix(texts), "other_line_id"
    )
    shared_words = F.array_intersect(_words(F.col("line")), _words(F.col("other_line")))
    min_overlap = jaccard.overlap(F.col("size"), F.col("other_size"))
    similar_pairs = text_pairs.filter(
        F.size(F.array_remove(shared_words, "")) >= min_overlap
    )
    return similar_pairs.select(F.greatest(*pairs.columns).alias("line_id")).distinct()


def _lookup_line_texts(lines: DataFrame, corpus: DataFrame) -> DataFrame:
    """Look up the text of the given lines in the corpus."""
    lines_by_doc = lines.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line_id", "line_no", "size")).alias("wanted")
    )
    joined = join_to_documents(corpus, lines_by_doc, "inner")
    split_docs = joined.select(
        "wanted", _split_normalized_lines(F.col("doc.text")).alias("lines")
    )

    def with_text(line_ref: Column) -> Column:
        return line_ref.withField(
            "line", F.col("lines")[line_ref["line_no"]]
        ).dropFields("line_no")

    return split_docs.select(F.inline(F.transform("wanted", with_text))).distinct()


def _rebuild_texts(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Rebuild each text from its retained lines and blank lines."""

    def index_if_blank(line: Column, index: Column) -> Column:
        return F.when(F.ltrim(line, F.lit(" " + _OTHER_WHITESPACE)) == "", index)

    split_docs = join_to_documents(docs, retained).select(
        "doc",
        F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
        F.split("doc.text", "\n").alias("lines"),
    )
    blank_indices = F.array_compact(F.transform("lines", index_if_blank))
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda i: F.col("lines")[i]
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blank"), F.lit(0)).cast(
        "bigint"
    )
    doc = (
        F.col("doc")
        .withField("text", F.array_join(output_lines, "\n"))
        .withField("n_lines", n_lines)
        .withField("n_removed", n_lines - F.size("kept"))
    )
    return (
        split_docs.withColumn("blank", blank_indices)
        .select(doc.alias("doc"))
        .select("doc.*")
    )
