"""Resumable iteration: loop state written to a shared folder every few steps.

Writing the state both cuts the lineage (each step nests the previous plan) and lets a
stopped job resume from its last saved step. A step is committed only when its marker row
is written after the state itself, so a half-written step is never read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockline.sources.sinks import read_if_written


class StepStore:
    """Saves and restores ``(step, state)`` pairs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, every: int = 5):
        if every < 1:
            raise ValueError("every must be at least 1")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.every = every

    def _step_path(self, step: int) -> str:
        return f"{self.folder}/step={step:06d}"

    def latest(self) -> tuple[int, DataFrame | None]:
        """The last committed step and its state, or ``(0, None)`` when nothing is saved."""
        marks = read_if_written(self.spark, f"{self.folder}/_committed")
        if marks is None:
            return 0, None
        row = marks.agg(F.max("step").alias("step")).first()
        if row is None or row["step"] is None:
            return 0, None
        step = int(row["step"])
        return step, self.spark.read.parquet(self._step_path(step))

    def save(self, step: int, state: DataFrame) -> DataFrame:
        """Write ``state`` for ``step``, commit it, and return it read back from storage."""
        path = self._step_path(step)
        state.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(step,)], "step int").write.mode("append").parquet(
            f"{self.folder}/_committed"
        )
        return self.spark.read.parquet(path)

    def due(self, step: int, last: int) -> bool:
        """Whether ``step`` should be saved: every ``every`` steps and at the end."""
        return step == last or step % self.every == 0


def run_steps(store: StepStore, initial, step_fn, steps: int) -> DataFrame:
    """Run ``step_fn`` ``steps`` times from ``initial()``, resuming from ``store`` if possible.

    ``initial`` is a callable so that a resumed run does not even plan the start state.
    Every ``store.every`` steps the state is written to storage and read back: that cuts the
    plan, bounds what a lost executor costs to recompute, and is where a stopped run resumes.
    The steps between two writes run as one plan, so a step should read its state only once.
    """
    done, state = store.latest()
    if state is None or done > steps:
        done, state = 0, initial()
    for step in range(done + 1, steps + 1):
        state = step_fn(state, step)
        if store.due(step, steps):
            state = store.save(step, state)
    return state
