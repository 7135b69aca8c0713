"""Detect credentials in text using only built-in DataFrame functions.

Regular expressions match secrets in known formats. Other formats are detected by two first-order character-level
Markov models: one for random strings and one for ordinary identifiers. A long token is reported if it is much more
likely under the random model than under the identifier model.
"""

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    explode,
    least,
    length,
    lit,
    overlay,
    pmod,
    posexplode,
    position,
    regexp_extract_all,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from footfall.functions.frames import constant_array, make_struct
from footfall.llm.documents import sample_training_documents, sanitized_text
from footfall.llm.expressions import let, slice_array, index_range, prefix_sums
from footfall.operators.skew import repartition_for_explode

# The characters that make up tokens and form the models' vocabulary.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Common key encodings: hexadecimal, base 36, base 62, and standard and URL-safe base 64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)


class SecretPattern(NamedTuple):
    """A regex whose ``group`` captures a secret of at least ``min_length`` characters. The group must end the match."""

    kind: str
    pattern: str
    group: int
    min_length: int


# A value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Candidate tokens to be scored by the Markov models.
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16)


class MarkovModels(NamedTuple):
    """A row-major table over ``ALPHABET`` bigrams of log P(second | first), random model minus identifier model."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the random-to-identifier log-likelihood ratio in nats. Characters outside the alphabet add 0."""
        table = constant_array(self.log_ratios, "double")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + table[transition],
        )


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each bigram whose characters are both in the alphabet."""
    codes = transform(split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1)

    def encode_bigrams(codes: Column) -> Column:
        valid_positions = F.filter(
            index_range(F.size(codes) - 1), lambda i: least(codes[i], codes[i + 1]) >= 0
        )
        return transform(
            valid_positions, lambda i: codes[i] * len(ALPHABET) + codes[i + 1]
        )

    return let(codes, encode_bigrams)


def train_markov_models(samples: DataFrame, smoothing: float = 0.02) -> MarkovModels:
    """Fit both models to rows of ``token`` and ``is_random``.

    Transitions are counted in Spark, so the driver collects at most two counts per bigram. Each model is interpolated
    with a uniform distribution of weight ``smoothing``, which limits the influence of a single unusual character. Rows
    containing nulls are ignored. With no samples, both models are uniform and report nothing.
    """
    transitions = samples.select(
        "is_random", explode(_transition_indices(col("token"))).alias("transition")
    ).dropna()
    size = len(ALPHABET)
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "transition").count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // size] += count

    def likelihood(is_random: bool, transition: int) -> float:
        observed = (counts[is_random, transition] + 1 / size) / (
            totals[is_random, transition // size] + 1
        )
        return (1 - smoothing) * observed + smoothing / size

    return MarkovModels(
        [
            round(math.log(likelihood(True, i) / likelihood(False, i)), 4)
            for i in range(size**2)
        ]
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = 500, max_bytes: int = 2**21
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_random`` training rows for a corpus with no reviewed findings yet.

    Ordinary identifiers are built in common naming styles from the plain words in a sample of at most
    ``max_documents`` documents and ``max_bytes`` bytes. Random strings are sampled uniformly from each of
    ``KEY_ALPHABETS``. The result is empty if the corpus has no plain words.
    """
    plain_words = regexp_extract_all("text", lit(r"\b[A-Z]?[a-z]{2,20}\b"), 0)

    def split_into_triples(words: Column) -> Column:
        return transform(
            index_range((F.size(words) / 3).cast("int")),
            lambda i: slice_array(words, 3 * i, lit(3)),
        )

    sample = repartition_for_explode(
        sample_training_documents(docs, lit(False), max_documents, max_bytes)
    )
    triples = sample.select(
        "draw", posexplode(let(plain_words, split_into_triples)).alias("place", "words")
    )
    triples = triples.select("words", xxhash64("draw", "place").alias("seed"))

    def sample_index(salt: Column | str, num_choices: Column | int) -> Column:
        return pmod(xxhash64("seed", lit(salt)), lit(num_choices)).cast("int")

    def generate_random_key(alphabet: Column) -> Column:
        chars = transform(
            index_range(lit(24)),
            lambda i: alphabet.substr(sample_index(i, length(alphabet)) + 1, lit(1)),
        )
        return concat_ws("", chars)

    styles = _identifier_styles(
        col("words"), sample_index("number", 10**9).cast("string")
    )
    identifier = array(*styles)[sample_index("style", len(styles))]
    key = let(
        lit(list(KEY_ALPHABETS))[sample_index("alphabet", len(KEY_ALPHABETS))],
        generate_random_key,
    )
    return triples.select(
        stack(lit(2), identifier, lit(False), key, lit(True)).alias(
            "token", "is_random"
        )
    )


def _identifier_styles(words: Column, number: Column) -> list[Column]:
    def to_ascii_upper(text: Column) -> Column:
        return translate(text, string.ascii_lowercase, string.ascii_uppercase)

    capitalized = transform(
        words, lambda word: overlay(word, to_ascii_upper(word.substr(1, 1)), 1)
    )
    joined = [concat_ws(separator, words) for separator in ("", "_", "-", "/")]
    numbered = [
        concat_ws(separator, words[0], number, number.substr(1, 2), words[0])
        for separator in "_-/"
    ]
    return [
        *joined,
        *map(to_ascii_upper, joined[:2]),
        concat_ws("", capitalized),
        *numbered,
        number,
    ]


def find_secrets(
    docs: DataFrame, models: MarkovModels, min_ratio: float = 8.0
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start``, ``end``, ``value_start`` and the log-likelihood ``ratio``.

    Offsets are zero-based code point positions with exclusive ends. Matches of one kind are leftmost and
    non-overlapping, but different kinds may overlap. Matches of ``KNOWN_SECRET_PATTERNS`` are always reported. An
    assignment's span includes its name, and the secret itself begins at ``value_start``. Any token of 16 or more
    characters is reported as ``random`` if its ratio is at least ``min_ratio``. Spans are sorted by start, then by
    pattern order with ``random`` last. Null or empty text yields no spans. Rows are scanned independently, without a
    shuffle, so ids and duplicate rows do not affect the result.
    """

    def scan(text: Column) -> Column:
        span_arrays = [
            _find_match_spans(text, pattern, rank)
            for rank, pattern in enumerate(
                (*KNOWN_SECRET_PATTERNS, RANDOM_TOKEN_PATTERN)
            )
        ]
        return F.filter(
            transform(sort_array(concat(*span_arrays)), score_span), should_report
        )

    def score_span(span: Column) -> Column:
        ratio = models.log_likelihood_ratio(span["secret"]).alias("ratio")
        return struct(
            *[
                span[field].alias(field)
                for field in ("kind", "start", "end", "value_start")
            ],
            ratio
        )

    def should_report(span: Column) -> Column:
        return (span["kind"] != RANDOM_TOKEN_PATTERN.kind) | (
            span["ratio"] >= min_ratio
        )

    return docs.withColumn("secrets", let(sanitized_text(), scan))


def _find_match_spans(text: Column, secret_pattern: SecretPattern, rank: int) -> Column:
    """Return match spans. Spark does not expose per-match offsets, so they are prefix sums of gap and match lengths."""
    pattern = lit(secret_pattern.pattern)

    def build_span(match: Column, end: Column) -> Column:
        return make_struct(
            start=end - length(match["whole"]),
            rank=rank,
            kind=secret_pattern.kind,
            end=end,
            value_start=end - length(match["secret"]),
            secret=match["secret"],
        )

    def add_offsets(matches: Column) -> Column:
        lengths = transform(
            matches, lambda match: length(match["gap"]) + length(match["whole"])
        )
        return zip_with(matches, prefix_sums(lengths), build_span)

    def locate_secrets(secrets: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(secrets))
        matches = arrays_zip(gaps, regexp_extract_all(text, pattern, 0), secrets)
        spans = let(
            matches.cast("array<struct<gap: string, whole: string, secret: string>>"),
            add_offsets,
        )
        valid_spans = F.filter(
            spans, lambda span: length(span["secret"]) >= secret_pattern.min_length
        )
        return when(F.size(secrets) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, secret_pattern.group), locate_secrets)
