import math
import zlib
from itertools import combinations

from pyspark.sql.functions import col, lit

from sensorlake.llm import fingerprints
from sensorlake.llm.fingerprints import MAX_DIFFERENCE, difference, digest, likeness
from tests.llm.support import (
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_words,
    text,
    with_conflicting_columns,
)


def reference_digest_parts(value: str | None) -> tuple[int, int, list[int]]:
    """Compute a text's checksum, length bucket and quartiles in pure Python, one byte triplet at a time."""
    raw, counts = (value or "").encode(), [0] * 256
    padded = bytes(4) + raw
    for multiplier, (first, second) in zip(
        fingerprints._MULTIPLIERS, combinations(range(4), 2)
    ):
        for a, b, c in zip(padded[first:], padded[second:], raw):
            counts[(a << 16 | b << 8 | c) * multiplier % 2**32 >> 24] += 1
    thresholds = sorted(counts)[63:192:64]
    quartiles = [sum(count > threshold for threshold in thresholds) for count in counts]
    return zlib.crc32(raw) % 256, int(math.log(len(raw) + 1, 1.25)), quartiles


def reference_digest(value: str | None) -> str:
    checksum, length, quartiles = reference_digest_parts(value)
    return f"{checksum:02x}{length:02x}{int(''.join(['00', '01', '11', '10'][q] for q in quartiles), 2):0128x}"


def reference_difference(left: str, right: str) -> int:
    (checksum_a, length_a, a), (checksum_b, length_b, b) = reference_digest_parts(
        left
    ), reference_digest_parts(right)
    body_distance = sum([0, 1, 2, 6][abs(x - y)] for x, y in zip(a, b))
    return min(
        MAX_DIFFERENCE,
        (checksum_a != checksum_b)
        + 4 * min(abs(length_a - length_b), 12)
        + body_distance,
    )


def compare_digests(spark, pairs, metric) -> list:
    digests = spark.createDataFrame(pairs, "a string, b string").select(
        *(digest(col(c)).alias(c) for c in "ab")
    )
    return [row[0] for row in digests.select(metric(col("a"), col("b"))).collect()]


def test_digest_matches_reference_for_edge_cases_and_long_texts(spark):
    texts = [None, "", "a", "字😀\0", "a" * 500, text(1, 50), text(1, 50)]
    texts += ["", text(2, 45_000), "", text(3, 9_000), "end"]
    docs = with_conflicting_columns(documents(spark, texts), "digest").coalesce(1)
    assert [row[0] for row in docs.select(digest(docs.text)).collect()] == [
        reference_digest(value) for value in texts
    ]


def test_difference_matches_reference(spark):
    pairs = list(
        combinations(
            ["", "x", "a" * 900, text(1, 30), text(2, 300), text(2, 320), text(2, 320)],
            2,
        )
    )
    assert compare_digests(spark, pairs, difference) == [
        reference_difference(*pair) for pair in pairs
    ]


def test_similarity_decreases_with_more_edits(spark):
    words = generate_words(1, 600)
    variants = [
        words,
        apply_random_edits(words, 1, 6),
        apply_random_edits(words, 2, 100),
        generate_words(2, 600),
        [],
    ]
    scores = compare_digests(
        spark, [(" ".join(words), " ".join(variant)) for variant in variants], likeness
    )
    assert (
        scores[0] == 1
        and scores[-1] >= 0
        and all(a > b for a, b in zip(scores, scores[1:]))
    )


def test_null_digest_gives_null_similarity_without_shuffle(spark):
    scores = documents(spark, ["x"]).select(
        likeness(digest(col("text")), lit(None).cast("string"))
    )
    assert scores.first()[0] is None and "Exchange" not in get_executed_plan(scores)
    assert documents(spark, []).select(digest(col("text"))).collect() == []
