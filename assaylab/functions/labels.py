"""Column expressions for clinical labels and covariates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Response texts, compared after lower-casing only (no trimming).
RESPONDER = "responder"
NON_RESPONDER = "non_responder"

# Legacy "missing" value of the disease activity score.
DAS_MISSING_SENTINEL = -9.0


def response_label(status: Column | str) -> Column:
    """1 for a responder, 0 for a non-responder, NULL for anything else.

    The text is lower-cased but not trimmed, so ``'Responder '`` and
    ``'non-responder'`` stay unknown.
    """
    s = F.lower(F.col(status) if isinstance(status, str) else status)
    return (F.when(s == F.lit(RESPONDER), F.lit(1))
            .when(s == F.lit(NON_RESPONDER), F.lit(0))
            .cast("int"))


def activity_score(das28: Column | str) -> Column:
    """The disease activity score with the legacy ``-9`` read as NULL."""
    c = F.col(das28) if isinstance(das28, str) else das28
    return F.when(c == F.lit(DAS_MISSING_SENTINEL), F.lit(None).cast("double")).otherwise(c)
