"""Fault injection helpers that simulate a job crashing during a commit."""

from tillwise.sources.files import HadoopDirectory
from tillwise.sources.store import TableStore


class Stop(Exception):
    """Simulated application crash."""


def make_failing_store(
    store: TableStore, commits: int, after_publishing: bool = False
) -> TableStore:
    """Return a store on the same root that allows ``commits`` commits and fails the next after writing its rows."""

    class FailingCommitLog(HadoopDirectory):
        allowed = commits

        def publish_text(self, name: str, text: str) -> None:
            if self.allowed > 0 or after_publishing:
                super().publish_text(name, text)
            self.allowed -= 1
            if self.allowed < 0:
                raise Stop

    failing_store = TableStore(store.spark, store.root)
    failing_store._commits = FailingCommitLog(store.spark, f"{store.root}/_commits")
    return failing_store
