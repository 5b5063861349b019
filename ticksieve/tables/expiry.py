"""A namespace's retention cutoffs, which every job that adds or counts rows must apply."""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, timestamp_millis

from ticksieve.sources.storage import Folder
from ticksieve.tables.catalog import Namespace

_CUTOFF_FOLDERS = {
    "trades_before_ms": "_expired_before",
    "uploads_before": "_expired_uploads_before",
}


@dataclass(frozen=True)
class Expiry:
    """Retention cutoffs by trade time (silver) and upload (bronze, quarantine); None if unset."""

    trades_before_ms: int | None = None
    uploads_before: int | None = None

    @classmethod
    def of(cls, namespace: Namespace) -> "Expiry":
        """Load the highest cutoffs that have been used to expire rows in the namespace."""
        recorded_cutoffs = (
            _cutoff_folder(namespace, field.name).names() for field in fields(cls)
        )
        return cls(*(max(map(int, names), default=None) for names in recorded_cutoffs))

    def record(self, namespace: Namespace) -> None:
        for field_name, cutoff in asdict(self).items():
            if cutoff is not None:
                (_cutoff_folder(namespace, field_name) / str(cutoff)).create()

    def spares_time(self, column: str = "trade_time") -> Column:
        """Return a predicate for rows whose timestamp is null or at or after the cutoff."""
        if self.trades_before_ms is None:
            return lit(True)
        cutoff = timestamp_millis(lit(self.trades_before_ms))
        return isnull(column) | (col(column) >= cutoff)

    def spares_upload(self) -> Column:
        """Return a predicate for rows whose upload number is null or at or above the cutoff."""
        if self.uploads_before is None:
            return lit(True)
        return isnull("batch_no") | (col("batch_no") >= self.uploads_before)


def _cutoff_folder(namespace: Namespace, field_name: str) -> Folder:
    return namespace.folder / _CUTOFF_FOLDERS[field_name]
