"""Filter criteria for the documents and lines included in an extract."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetload.functions.clock import timestamp_ntz_literal
from vetload.functions.text import contains_any, folded_code

# Reporting starts at DEFAULT_START_DATE. AS_OF fixes the end of the default window so results are reproducible.
DEFAULT_START_DATE = datetime(2023, 1, 1)
AS_OF = datetime(2025, 6, 16, 12)

# Billing system codes for document type, document status and line type.
INVOICE_DOCUMENT_TYPE = "FAT"
CANCELLED_STATUS = "A"
PRODUCT_LINE_TYPE = "P"

# Section and family keywords that identify services, and the keyword that identifies club products.
SERVICE_SECTIONS = ("Cardiologia", "Imagem")
SERVICE_FAMILIES = ("Cirurgia", "Retorno", "Consulta")
VARIANT_SECTION = "Anestesia"
CLUB_KEYWORD = "Clube"


@dataclass(frozen=True)
class ExtractSpec:
    """An inclusive window of document dates and the keywords that select services.

    If ``end`` is None, the window ends at the current time, re-evaluated on each use.

    ``fold_codes`` compares the three codes as the billing database does, ignoring case and trailing spaces.
    It is off by default because the normalised comparison cannot be pushed down to the Parquet scan.
    """

    start: datetime = DEFAULT_START_DATE
    end: datetime | None = None
    sections: tuple[str, ...] = SERVICE_SECTIONS
    families: tuple[str, ...] = SERVICE_FAMILIES
    fold_codes: bool = False

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.last_moment.tzinfo:
            raise ValueError(
                "The books are kept on the local wall clock, so the window takes no time zone"
            )
        if self.last_moment < self.start:
            raise ValueError(
                f"The window ends at {self.last_moment}, before its start at {self.start}"
            )

    @property
    def last_moment(self) -> datetime:
        return self.end or datetime.now()

    def pinned(self) -> ExtractSpec:
        """Return a copy with a fixed end, for operations that need a consistent window throughout."""
        return replace(self, end=self.last_moment)

    def variant(self) -> ExtractSpec:
        """Return a copy that includes anaesthesia and truncates both window bounds to midnight."""
        sections = (*self.sections, VARIANT_SECTION)
        return replace(
            self,
            start=_start_of_day(self.start),
            end=_start_of_day(self.last_moment),
            sections=sections,
        )

    def is_invoice(self) -> Column:
        return self._has_code("documento", INVOICE_DOCUMENT_TYPE)

    def is_standing(self) -> Column:
        """Return a predicate for non-cancelled documents. It also filters out documents with a null status."""
        return ~self._has_code("estado", CANCELLED_STATUS)

    def is_product_line(self) -> Column:
        return self._has_code("tipo_linha", PRODUCT_LINE_TYPE)

    def in_window(self) -> Column:
        return F.call_function(
            "between",
            "data_documento",
            timestamp_ntz_literal(self.start),
            timestamp_ntz_literal(self.last_moment),
        )

    def is_service(self) -> Column:
        return contains_any("secao", self.sections) | contains_any(
            "familia", self.families
        )

    def _has_code(self, column: str, code: str) -> Column:
        return (
            folded_code(column) == code
            if self.fold_codes
            else F.expr(f"{column} = '{code}'")
        )


DEFAULT_SPEC = ExtractSpec(end=AS_OF)
OPEN_ENDED_SPEC = ExtractSpec()


def is_club_product() -> Column:
    return F.coalesce(contains_any("produto", [CLUB_KEYWORD]), F.lit(False))


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())
