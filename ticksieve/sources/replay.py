"""Replay a capture into a landing folder one upload at a time, as the feed delivered it."""

from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticksieve.session import unsorted_writes
from ticksieve.sources.storage import Folder, temporary_folder

# Each row group is read by one task, so small row groups let all cores read an upload in parallel.
ROW_GROUP_BYTES = 4 * 2**20


class Replay:
    """Moves uploads from a staging folder into a landing folder on demand."""

    def __init__(self, staging: Folder, landing: Folder):
        self._waiting = staging
        self._landing = landing.create()
        self._pending = sorted(
            int(name.removeprefix("upload=")) for name in staging.names()
        )

    @property
    def landing(self) -> str:
        return self._landing.path

    def waiting(self) -> list[str]:
        """Return the folder paths of the pending uploads, in upload order."""
        return [(self._waiting / f"upload={upload}").path for upload in self._pending]

    def land(self, up_to: int | None = None, without: Collection[int] = ()) -> str:
        """Land pending uploads numbered ``up_to`` or lower (all by default) in a single move.

        Uploads listed in ``without`` remain pending.
        """
        eligible_uploads = (
            upload for upload in self._pending if up_to is None or upload <= up_to
        )
        return self._deliver(
            [upload for upload in eligible_uploads if upload not in without]
        )

    def land_backlog(self, upload: int, age: timedelta) -> str:
        """Land ``upload`` if it is pending, backdating its file modification times by ``age``."""
        if upload not in self._pending:
            return self.landing
        (self._waiting / f"upload={upload}").backdate_files(age)
        return self._deliver([upload])

    def steps(self, uploads: int = 1) -> Iterator[int]:
        """Land pending uploads in groups of ``uploads``, yielding each group's last upload number."""
        while self._pending:
            last_upload = self._pending[:uploads][-1]
            self.land(up_to=last_upload)
            yield last_upload

    def _deliver(self, upload_numbers: list[int]) -> str:
        if upload_numbers:
            folder_name = f"through-{upload_numbers[-1]}"
            delivery_folder = (self._waiting / folder_name).create()
            for upload in upload_numbers:
                (self._waiting / f"upload={upload}").move_to(
                    delivery_folder / f"upload={upload}"
                )
            delivery_folder.move_to(self._landing / folder_name)
            self._pending = sorted(set(self._pending).difference(upload_numbers))
        return self.landing


def replay_lines(lines: DataFrame) -> AbstractContextManager[Replay]:
    """Return a context manager that replays ``raw_line`` by ``batch_no`` as JSON Lines files."""
    return _stage_replay(
        lines.select("raw_line", col("batch_no").alias("upload")), "text"
    )


def replay_messages(messages: DataFrame) -> AbstractContextManager[Replay]:
    """Return a context manager that replays decoded messages by ``batch_no`` as Parquet files."""
    return _stage_replay(messages.withColumn("upload", col("batch_no")), "parquet")


@contextmanager
def _stage_replay(df: DataFrame, file_format: str) -> Iterator[Replay]:
    with temporary_folder(df.sparkSession, "replay") as root:
        staging = root / "waiting"
        # Skip the shuffle so each task writes its own part of an upload, regardless of upload size.
        writer = df.write.partitionBy("upload").option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        with unsorted_writes(df.sparkSession):
            writer.format(file_format).save(staging.path)
        yield Replay(staging, root / "landing")
