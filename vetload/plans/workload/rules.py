"""Rules that assign a class and standard hours to each service line."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import all_of, as_column
from vetload.functions.text import ascii_upper, trimmed
from vetload.sources.schemas import require_columns

HOURS_TYPE = "decimal(4,2)"
UNCLASSIFIED = "Outros"

# Product families that count as visits.
CONSULTATION_FAMILIES = ("Consulta", "Consultas")
RETURN_VISIT_FAMILY = "Retorno"
VISIT_FAMILIES = (RETURN_VISIT_FAMILY, *CONSULTATION_FAMILIES)


@dataclass(frozen=True)
class Rule:
    """Assigns ``result`` to rows that match all of its conditions. An empty condition matches every row."""

    result: str | float
    classes: Sequence[str] = ()
    sections: Sequence[str] = ()
    families: Sequence[str] = ()
    except_families: Sequence[str] = ()
    centres: Sequence[str] = ()

    def __post_init__(self) -> None:
        conditions = (
            self.classes,
            self.sections,
            self.families,
            self.except_families,
            self.centres,
        )
        if any(isinstance(values, str) for values in conditions):
            raise ValueError(
                f"Each condition of the rule for {self.result!r} must be a list of labels"
            )

    def holds(self, is_in: Callable[[str, Sequence[str]], Column]) -> Column:
        allowed_values = {
            "classificacao": self.classes,
            "secao": self.sections,
            "familia": self.families,
            "centro": self.centres,
        }
        conditions = [
            is_in(col_name, values)
            for col_name, values in allowed_values.items()
            if values
        ]
        if self.except_families:
            conditions.append(~is_in("familia", self.except_families))
        return all_of(conditions)


@dataclass(frozen=True)
class RuleSet:
    """Ordered class rules and hour rules. The first match wins; the defaults are ``Outros`` and 0 hours."""

    classes: Sequence[Rule]
    hours: Sequence[Rule]

    def __post_init__(self) -> None:
        if any(
            rule.classes or rule.centres or not isinstance(rule.result, str)
            for rule in self.classes
        ):
            raise ValueError(
                "A class rule gives a name, and depends on section and family alone"
            )
        if not all(
            isinstance(rule.result, int | float) and 0 <= rule.result < 100
            for rule in self.hours
        ):
            raise ValueError("An hour rule gives a number from 0 to 99.99")

    @classmethod
    def from_file(cls, path: str | PathLike) -> RuleSet:
        """Load JSON of the form ``{"classes": [...], "hours": [...]}``, where each rule has the fields of ``Rule``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            [Rule(**rule) for rule in config["classes"]],
            [Rule(**rule) for rule in config["hours"]],
        )


# The hospital chain's service classes and standard hours per line, regardless of quantity.
DEFAULT_RULES = RuleSet(
    classes=(
        Rule("Cardiologia", sections=["Cardiologia"], except_families=VISIT_FAMILIES),
        Rule("Imagem", sections=["Imagem"]),
        Rule("Bloco Cirurgico", families=["Cirurgia"]),
        Rule("Clinica", families=VISIT_FAMILIES),
    ),
    hours=(
        Rule(0.75, classes=["Cardiologia"]),
        Rule(1.50, classes=["Clinica"], sections=["Cardiologia"]),
        Rule(1.00, classes=["Clinica"], families=CONSULTATION_FAMILIES),
        Rule(0.50, classes=["Clinica"]),
        Rule(0.50, classes=["Imagem"], centres=["RB"]),
        Rule(0.67, classes=["Imagem"]),
        Rule(3.00, classes=["Bloco Cirurgico"]),
    ),
)


def classify(fact: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add ``classificacao``, unless it already exists, and ``hora``.

    Rules use exact, case- and accent-sensitive matching on the trimmed section, family and centre.
    The source columns are not modified. A missing ``centro`` column is treated as an empty string.
    """
    require_columns(fact.columns, ["secao", "familia"], "The sales fact")
    centre = trimmed("centro") if "centro" in fact.columns else F.lit("")
    trimmed_cols = {
        "_secao": trimmed("secao"),
        "_familia": trimmed("familia"),
        "_centro": centre,
    }
    rule_inputs: Mapping[str, Column] = {
        name.lstrip("_"): F.col(name) for name in [*trimmed_cols, "classificacao"]
    }

    def is_in(col_name: str, values: Sequence[str]) -> Column:
        return rule_inputs[col_name].isin(*values)

    df = fact.withColumns(trimmed_cols)
    if "classificacao" not in fact.columns:
        df = df.withColumn(
            "classificacao", _first_match(rules.classes, is_in, UNCLASSIFIED)
        )
    return df.withColumn(
        "hora", _first_match(rules.hours, is_in, 0).cast(HOURS_TYPE)
    ).drop(*trimmed_cols)


def service_class(rules: RuleSet = DEFAULT_RULES, ignore_case: bool = False) -> Column:
    """Return a single column expression for the service class, optionally ignoring ASCII case when matching."""
    normalize = ascii_upper if ignore_case else as_column

    def is_in(col_name: str, values: Sequence[str]) -> Column:
        return normalize(trimmed(col_name)).isin(
            *(normalize(F.lit(value)) for value in values)
        )

    return _first_match(rules.classes, is_in, UNCLASSIFIED)


def _first_match(
    rules: Sequence[Rule],
    is_in: Callable[[str, Sequence[str]], Column],
    default: object,
) -> Column:
    result = F.lit(default)
    for rule in reversed(rules):
        result = F.call_function("if", rule.holds(is_in), F.lit(rule.result), result)
    return result
