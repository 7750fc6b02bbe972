"""Quality rules whose thresholds adapt to each language and source.

Each rule bounds one ratio. Its distribution is sketched per language and source, and a document fails
if its ratio is outside its group's Tukey fences, which are based on the interquartile range (IQR).
Unlike a fixed percentile cutoff, fences reject nothing in a group with no outliers.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import quantile_sketch
from quotemill.llm.frames import settle, unnest_columns, nest_columns
from quotemill.llm.text_signals import text_signals

MAX_BROADCAST_BYTES = 32 << 20

_GROUP_KEYS = ("lang", "source")
_QUARTILES = {"lower": 0.25, "upper": 0.75}
_BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class OutlierRule(NamedTuple):
    """A ``ratio`` of text signals as a SQL expression, with flags for whether low or high outliers fail.

    ``least_spread`` is a floor on the IQR, since many ratios are 0 for most prose.
    """

    ratio: str
    least_spread: float
    too_low: bool = False
    too_high: bool = False


RULES = {
    "word_length": OutlierRule(
        "word_chars / n_words", 0.5, too_low=True, too_high=True
    ),
    "symbols": OutlierRule("n_symbols / n_words", 0.03, too_high=True),
    "letters": OutlierRule("n_letters / word_chars", 0.08, too_low=True),
    "capitals": OutlierRule("n_capitals / word_chars", 0.04, too_high=True),
    "stop_words": OutlierRule("n_stop_words / n_words", 0.06, too_low=True),
    "duplicate_lines": OutlierRule("n_dup_lines / n_lines", 0.15, too_high=True),
    "repetition": OutlierRule("n_repeat_words / n_words", 0.15, too_high=True),
}


@dataclass(frozen=True)
class QualityRules:
    """Outlier rules with fences set ``reach`` times the IQR beyond the quartiles.

    A source with fewer than ``least_documents`` in a language falls back to the language-level fences, and a
    language with too few falls back to the corpus-level ones. A source's fences are capped at twice its
    language's margin, so that a mostly low-quality source cannot set its own baseline.
    """

    rules: Mapping[str, OutlierRule] = field(default_factory=RULES.copy)
    reach: float = 3.0
    least_documents: int = 50

    def sketches(self, signals_df: DataFrame) -> DataFrame:
        """Build one sketch per ``lang``, ``source`` and ``rule``. Multiple runs can be unioned for ``fences``."""
        ratios = signals_df.filter("NOT base_failed").select(
            *_GROUP_KEYS, F.explode(self._ratios()).alias("rule", "ratio")
        )
        return quantile_sketch.build_sketches(
            ratios, [*_GROUP_KEYS, "rule"], F.col("ratio")
        )

    def fences(self, sketches: DataFrame) -> DataFrame:
        """Compute a ``fences`` map from rule to ``low`` and ``high`` bounds for each ``lang`` and ``source``."""
        scopes = F.lit(["own", "language", "corpus"])
        scoped_df = sketches.withColumn("scope", F.explode(scopes)).withColumns(
            {
                "lang": F.expr("if(scope = 'corpus', '', lang)"),
                "source": F.expr("if(scope = 'own', source, '')"),
            }
        )
        keys = ["scope", *_GROUP_KEYS, "rule"]
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge_sketches(scoped_df, keys), keys, _QUARTILES
        )
        min_iqr = F.create_map(
            *(
                F.lit(item)
                for name, rule in self.rules.items()
                for item in (name, rule.least_spread)
            )
        )
        margin = self.reach * F.greatest(
            F.col("upper") - F.col("lower"), min_iqr[F.col("rule")]
        )
        baseline_sql = "struct(size, lower - margin AS low, upper + margin AS high, margin) AS norm"
        baselines_df = settle(
            quartiles.withColumn("margin", margin).selectExpr(*keys, baseline_sql),
            "norms",
        )

        def select_scope(scope: str, *key_cols: str) -> DataFrame:
            return baselines_df.filter(F.col("scope") == scope).select(
                *key_cols, "rule", F.col("norm").alias(scope)
            )

        joined_df = (
            select_scope("own", *_GROUP_KEYS)
            .join(select_scope("language", "lang"), ["lang", "rule"])
            .join(select_scope("corpus"), "rule")
        )
        fallback_df = joined_df.withColumn(
            "wider",
            F.expr(f"if(language.size >= {self.least_documents}, language, corpus)"),
        )
        resolved_df = fallback_df.withColumn(
            "norm", F.expr(f"if(own.size >= {self.least_documents}, own, wider)")
        )
        bounds = F.expr("""struct(
                greatest(norm.low, wider.low - wider.margin) AS low,
                least(norm.high, wider.high + wider.margin) AS high)""")
        return resolved_df.groupBy(*_GROUP_KEYS).agg(
            F.map_from_entries(F.collect_list(F.struct("rule", bounds))).alias("fences")
        )

    def judge(self, signals_df: DataFrame, fences: DataFrame) -> DataFrame:
        """Add ``failed_rules`` and ``kept``. Bounds are inclusive, and a group with no fences passes every rule.

        The fences are broadcast if they are small. Otherwise adaptive query execution handles skewed groups.
        """
        fences = settle(fences, "fences")
        estimated_bytes = fences.selectExpr(
            "sum(octet_length(lang) + octet_length(source) + 64L * size(fences))"
        ).first()[0]
        joined_df = signals_df.join(
            (
                F.broadcast(fences)
                if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
                else fences
            ),
            [*_GROUP_KEYS],
            "left",
        )
        failure_exprs = []
        for name, rule in self.rules.items():
            ratio = F.when(F.col("n_words") > 0, F.expr(rule.ratio))
            bounds = F.col("fences")[name]
            is_outlier = (ratio < bounds["low"]) & F.lit(rule.too_low) | (
                ratio > bounds["high"]
            ) & F.lit(rule.too_high)
            failure_exprs.append(F.when(is_outlier, name))
        result_df = joined_df.select(
            *signals_df.columns,
            F.array_compact(F.array(*failure_exprs)).alias("failed_rules"),
        )
        return result_df.withColumn(
            "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
        )

    def _ratios(self) -> Column:
        return F.create_map(
            *(
                item
                for name, rule in self.rules.items()
                for item in (F.lit(name), F.expr(rule.ratio))
            )
        )


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return each document as ``row``, with its ``lang`` and ``source`` (empty if null), signals and ``base_failed``.

    ``base_failed`` is true if a document has fewer than 50 words or more than half of its words are repeated.
    These documents are always rejected and do not contribute to the fences.
    """
    group_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _GROUP_KEYS
    }
    signals_df = nest_columns(
        docs, **group_cols, signals=text_signals(F.col("text"))
    ).select("row", *_GROUP_KEYS, "signals.*")
    return signals_df.withColumn("base_failed", F.expr(_BASE_FAILED_SQL))


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, group keys, signals, ``base_failed``, ``failed_rules`` and ``kept`` for each row.

    Null or empty text fails the base check. A null language or source is an ordinary group. Duplicate
    rows are each counted and get the same result, and empty input gives empty output.
    """
    signals_df = settle(
        compute_quality_signals(docs).select("row.doc_id", "*").drop("row"), "signals"
    )
    return rules.judge(signals_df, rules.fences(rules.sketches(signals_df)))


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``quality_report`` marks as kept. Signals are computed twice to avoid storing the text."""
    signals_df = compute_quality_signals(docs)
    return unnest_columns(
        rules.judge(signals_df, rules.fences(rules.sketches(signals_df))).filter("kept")
    )
