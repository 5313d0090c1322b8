"""Barcode normalization. Legacy exports often contain only the item number; the target requires the full barcode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reshelve.config import Site
from reshelve.functions.text import (
    ColumnOrName,
    as_column,
    has_text,
    null_to_empty,
    replace_literals,
)


def normalize_barcode(barcode: ColumnOrName, prefix: str, width: int = 9) -> Column:
    """Return the full barcode: the prefix plus the leading integer (0 if none), zero-padded and never truncated.

    Values that already start with the prefix are unchanged. The integer is handled as a string to avoid overflow.
    """
    barcode = null_to_empty(barcode)
    digits = F.regexp_extract(barcode, r"\A\s*+[+-]?0*+(\d*+)", 1)
    sign = F.when(barcode.rlike(r"\A\s*+-0*+[1-9]"), "-").otherwise("")
    padding = F.repeat(F.lit("0"), width - F.length(sign) - F.length(digits))
    return F.when(barcode.startswith(prefix), barcode).otherwise(
        F.concat(F.lit(prefix), sign, padding, digits)
    )


def normalize_loan_barcode(barcode: ColumnOrName, site: Site) -> Column:
    """Normalize a loan report barcode. Even blank values are expanded to a full barcode."""
    return normalize_barcode(barcode, site.barcode_prefix, site.barcode_width)


def normalize_fine_barcode(barcode: ColumnOrName, site: Site) -> Column:
    """Normalize a fine report barcode after removing spaces. '' and '0' mark a fine with no item and are preserved."""
    stripped = replace_literals(null_to_empty(barcode), [(" ", "")])
    return F.when(stripped.isin("", "0"), stripped).otherwise(
        normalize_loan_barcode(stripped, site)
    )


def normalize_holding_barcode(barcode: ColumnOrName, site: Site) -> Column:
    """Normalize a holding barcode. Blanks are preserved so that cleansing can still detect missing barcodes."""
    return F.when(has_text(barcode), normalize_loan_barcode(barcode, site)).otherwise(
        as_column(barcode)
    )
