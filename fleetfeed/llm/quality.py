"""Score document quality using weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. There are no ground-truth
labels: expectation-maximisation uses agreement between rules to estimate each rule's accuracy on
good and bad documents (Dawid and Skene, 1979). Filtering uses the posterior probability of being
good, so one noisy rule cannot override the reliable ones. Text is processed only with built-in
Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.support.columns import (
    pack_carry_columns,
    null_to_empty,
    read_texts,
    unpack_carry_columns,
)
from fleetfeed.operators.rows import project_once
from fleetfeed.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fitting collects one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
MAX_ITERATIONS = 200

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht und von zu
    au dans de du en est et la le les pour que qui sur un une
    al con del el es las lo los no para por se una y
""".split()


class Rule(NamedTuple):
    """A labelling function with two SQL predicates over `MEASURES`. Abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.2 * n_words"),
    Rule("punctuation", "n_marks < 0.07 * word_chars", "n_marks > 0.12 * word_chars"),
    Rule("capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule("digits", "n_digits < 0.1 * word_chars", "n_digits > 0.3 * word_chars"),
    Rule("stop_words", "n_stop_words > 0.1 * n_words", "n_stop_words < 0.03 * n_words"),
    Rule(
        "sentences", "n_closed_lines > 0.5 * n_lines", "n_closed_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 9 * n_words",
        "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    ),
)

# Each stage can reference arrays from earlier stages. Word trigrams are first sorted by hash, with
# their position packed into the low bits. Only trigrams with matching hashes are compared as text.
_MEASURE_STAGES = (
    {
        "words": r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    },
    {
        "hashed": """sort_array(transform(array_repeat(0, size(words) - 2), (_, i) ->
            shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 31) | i))""",
    },
    {
        "suspects": """sort_array(transform(
            transform(
                filter(hashed, (key, i) -> shiftright(key ^ get(hashed, i - 1), 31) = 0
                                        OR shiftright(key ^ get(hashed, i + 1), 31) = 0),
                key -> int(key & 2147483647)),
            i -> named_struct(
                'window', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'place', i)))""",
    },
    {
        "repeats": """sort_array(filter(suspects, (s, i) ->
            s.window IN (get(suspects, i - 1).window, get(suspects, i + 1).window)).place)""",
    },
)

MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": """aggregate(
        transform(repeats, (place, i) -> least(3, get(repeats, i + 1) - place)),
        0, (total, n) -> total + n)""",
    "n_lines": "size(lines)",
    "n_closed_lines": r"""size(filter(lines, line ->
        right(rtrim(' \t\r"\')”»', line), 1) IN ('.', '?', '!', '。')))""",
    "n_marks": r"regexp_count(text, r'\p{Punct}')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_digits": "regexp_count(text, '[0-9]')",
    "n_stop_words": f"size(filter(words, word -> word IN {tuple(STOP_WORDS)}))",
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy on each class."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def weights(self) -> list[dict[int, float]]:
        """Return, for each rule, each vote's contribution to the log odds of being good."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        log_odds = F.lit(self.prior_log_odds())
        for vote, weight in zip(votes, self.weights(), strict=True):
            log_odds += F.lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[vote - BAD]
        return 1 / (1 + F.exp(-log_odds))


# Priors, weighted as a pseudo-count of PRIOR_WEIGHT documents. They assume that most documents are
# good, that a rule rarely rejects a good one, and that it detects only some kinds of bad document.
PRIOR_WEIGHT = 20
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.4


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit rule accuracies by expectation-maximisation from document counts per vote pattern."""

    def estimate_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + PRIOR_WEIGHT * prior) / (
            successes + failures + PRIOR_WEIGHT
        )

    patterns = sorted(pattern_counts.items())
    model = LabelModel(
        PRIOR_GOOD_SHARE, [PRIOR_ON_GOOD] * n_rules, [PRIOR_ON_BAD] * n_rules
    )
    previous_posteriors = [math.inf] * len(patterns)
    for _ in range(MAX_ITERATIONS):
        weights, bias = model.weights(), model.prior_log_odds()
        posteriors = [
            1 / (1 + math.exp(-bias - sum(map(dict.get, weights, v))))
            for v, _ in patterns
        ]
        if math.dist(posteriors, previous_posteriors) < 1e-9:
            break
        previous_posteriors = posteriors

        good_counts, bad_counts = (
            [dict.fromkeys(weight, 0.0) for weight in weights] for _ in range(2)
        )
        for (votes, count), posterior in zip(patterns, posteriors, strict=True):
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += count * posterior
                bad_counts[rule_index][vote] += count * (1 - posterior)
        sensitivities = [
            estimate_rate(counts[GOOD], counts[BAD], PRIOR_ON_GOOD)
            for counts in good_counts
        ]
        specificities = [
            estimate_rate(counts[BAD], counts[GOOD], PRIOR_ON_BAD)
            for counts in bad_counts
        ]
        model = LabelModel(
            estimate_rate(
                sum(good_counts[0].values()),
                sum(bad_counts[0].values()),
                PRIOR_GOOD_SHARE,
            ),
            sensitivities,
            # Clamp so that a rule can be uninformative, but a BAD vote never raises the score.
            [
                max(tnr, 1 - tpr)
                for tnr, tpr in zip(specificities, sensitivities, strict=True)
            ],
        )
    return model


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Score each document using a label model fitted to the votes on all documents.

    Adds the `MEASURES`, the `votes` struct, `quality` (the probability of being good),
    `base_failed` (fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` % of words in repeated
    trigrams) and `kept` (not `base_failed`, and `quality` of at least `min_probability`).

    Null and empty texts have all-zero measures, get no votes and fail the base check. Texts are
    never truncated. Duplicate rows all count in the fit and get the same result; ids are ignored.
    Empty input returns no rows. The columns in `carry` (all by default) are passed through.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    rows = pack_carry_columns(docs, carry, text=null_to_empty("text"))
    for stage in _MEASURE_STAGES:
        rows = rows.select(
            "*", project_once({name: F.expr(sql) for name, sql in stage.items()})
        )
    measure_exprs = (f"bigint({sql}) AS {name}" for name, sql in MEASURES.items())
    with_votes = materialize(rows.selectExpr("row", *measure_exprs)).withColumn(
        "votes", F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    )

    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    quality = model.posterior([F.col("votes")[rule.name] for rule in rules])
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    is_accepted = ~base_failed & (quality >= min_probability)
    return unpack_carry_columns(
        with_votes,
        *MEASURES,
        "votes",
        quality=quality,
        base_failed=base_failed,
        kept=is_accepted,
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base measures, `kept` flag and quality score."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored = assess_quality(read_texts(spark, sf_dir), carry=["doc_id"])
    return scored.select("doc_id", *base_columns, "kept", "quality")
