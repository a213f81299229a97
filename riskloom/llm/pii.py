"""PII detection and redaction using weak supervision, with no labelled data.

Text processing uses only row-level Spark built-in functions. Fitting shuffles and collects only
vote pattern counts, so the number of collected rows is bounded regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import quoted
from riskloom.llm.linear import fit_logistic, sigmoid
from riskloom.llm.pii_labelers import (
    PII_TYPES,
    LABELERS,
    TRAITS,
    PiiType,
    build_candidates_sql,
)
from riskloom.llm.sql_text import array, bind_variables, string_literal, prefix_scan

# Pseudo-count: each labeler's prior reliability carries the weight of this many votes.
_PRIOR_VOTES = 50
_RELIABILITY_RANGE = (0.5, 0.99)
_MAX_EM_ITERATIONS = 200
# Sample weight of an extra training copy of each candidate with its votes masked. This teaches the
# classifier to fall back on traits when all labelers abstain: such candidates are accepted only if
# most similar candidates were voted PII.
_HIDDEN_VOTES_WEIGHT = 0.25


def estimate_reliabilities(
    votes: np.ndarray, is_base: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Uses the Dawid and Skene (1979) model with one accuracy per labeler. Each row of ``votes`` is
    a pattern that occurs ``counts`` times; ``is_base`` marks the patterns known to be PII.
    """
    priors = reliabilities = np.array(list(LABELERS.values()))
    for _ in range(_MAX_EM_ITERATIONS):
        pii_probs = np.where(is_base, 1.0, sigmoid(votes @ _log_odds(reliabilities)))
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        estimate = (n_correct + _PRIOR_VOTES * priors) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities):
            break
    return reliabilities


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


@dataclass(frozen=True)
class PiiDetector:
    """A logistic classifier of candidate spans, trained on the labelers' aggregated votes.

    Base spans are always PII. Other candidates are accepted if their probability is at least
    ``threshold`` and no other span contains them. Offsets are in code points; ``stop`` is exclusive.

    Attributes:
        weights: for each PII type, the vote coefficients followed by the trait coefficients.
    """

    reliabilities: Mapping[str, float]
    weights: Sequence[Sequence[float]]
    threshold: float = 0.7
    kinds: Sequence[PiiType] = PII_TYPES

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        threshold: float = 0.7,
        kinds: Sequence[PiiType] = PII_TYPES,
    ) -> PiiDetector:
        """Fit on all candidate spans, falling back to the prior reliabilities if there are none."""
        candidates = docs.select(F.inline(F.expr(build_candidates_sql("text", kinds))))
        patterns = sorted(
            candidates.groupBy("kind", "base", "votes", "traits").count().collect()
        )

        def to_array(name: str, *shape: int) -> np.ndarray:
            return np.array([pattern[name] for pattern in patterns], np.int64).reshape(
                -1, *shape
            )

        votes = to_array("votes", len(LABELERS))
        is_base = to_array("base") == 1
        counts = to_array("count")
        reliabilities = estimate_reliabilities(votes, is_base, counts)

        traits = np.zeros((len(patterns), len(kinds), len(TRAITS)))
        traits[np.arange(len(patterns)), to_array("kind")] = to_array(
            "traits", len(TRAITS)
        )
        traits = traits.reshape(-1, len(kinds) * len(TRAITS))
        non_base_counts = counts * ~is_base
        all_coefs = fit_logistic(
            features=np.block([[votes, traits], [0 * votes, traits]]),
            targets=np.tile(sigmoid(votes @ _log_odds(reliabilities)), 2),
            weights=np.append(non_base_counts, _HIDDEN_VOTES_WEIGHT * non_base_counts),
            prior=np.append(_log_odds(reliabilities), np.zeros(traits.shape[1])),
        )
        vote_coefs, trait_coefs = np.split(all_coefs, [len(LABELERS)])
        weights = [
            np.append(vote_coefs, coefs).tolist()
            for coefs in np.split(trait_coefs, len(kinds))
        ]
        return cls(
            dict(zip(LABELERS, reliabilities.tolist())), weights, threshold, kinds
        )

    @classmethod
    def from_json(cls, payload: dict[str, Any]) -> PiiDetector:
        """Deserialise a detector. Load only trusted input: the SQL in its PII types is executed."""
        kinds = tuple(
            PiiType(**{**kind, "cues": tuple(kind["cues"])})
            for kind in payload["kinds"]
        )
        return cls(**{**payload, "kinds": kinds})

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    def spans(self, text_col: str = "text") -> Column:
        """Return PII spans as ``kind, start, stop, base, score``, sorted by kind, then start.

        Spans of different PII types may overlap. Null text has no spans.
        """
        names = array(string_literal(kind.name) for kind in self.kinds)
        fields = "span.start, span.stop, span.base, span.score"
        by_kind = f"transform({self._by_start(text_col)}, span -> struct(span.kind, {fields}))"
        named_span = f"struct({names}[span.kind] AS kind, {fields})"
        return F.expr(f"transform(sort_array({by_kind}), span -> {named_span})")

    def redact(self, text_col: str = "text") -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``, preserving nulls.

        Overlapping spans are merged and use the first span's tag.
        """
        tags = array(string_literal(f"[{kind.name.upper()}]") for kind in self.kinds)
        # Slice a character array because a substring would rescan the text up to its offset.
        gap = "array_join(slice(characters, reach[n] + 1, span.start - reach[n]), '')"
        segment = f"if(span.start < reach[n], '', concat({gap}, {tags}[span.kind]))"
        segments = f"array_join(transform(spans, (span, n) -> {segment}), '')"
        redacted = bind_variables(
            f"concat({segments}, substr({quoted(text_col)}, element_at(reach, -1) + 1))",
            characters=f"split({quoted(text_col)}, '')",
            reach=prefix_scan("spans.stop", "greatest(so_far, item)"),
        )
        result_sql = f"if(size(spans) > 0, {redacted}, {quoted(text_col)})"
        return F.expr(bind_variables(result_sql, spans=self._by_start(text_col)))

    def _by_start(self, text_col: str) -> str:
        """Build SQL for the accepted spans, sorted by start offset, then by descending length."""
        weights = array(
            array(f"{weight!r}D" for weight in coefs) for coefs in self.weights
        )
        terms = (
            f"zip_with({weights}[c.kind], concat(c.votes, c.traits), (w, x) -> w * x)"
        )
        log_odds = f"aggregate({terms}, 0D, (total, term) -> total + term)"
        score = f"if(c.base, 1D, 1 / (1 + exp(-{log_odds})))"
        span = f"struct(c.start, -c.stop AS shortness, c.kind, c.stop, c.base, {score} AS score)"
        scored = f"transform({build_candidates_sql(quoted(text_col), self.kinds)}, c -> {span})"
        return bind_variables(
            "filter(accepted, (span, n) -> span.base OR span.stop > reach[n])",
            accepted=f"sort_array(filter({scored}, span -> span.score >= {self.threshold!r}D))",
            reach=prefix_scan("accepted.stop", "greatest(so_far, item)"),
        )
