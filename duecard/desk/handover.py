"""Checkpoint state between batches so that a job can resume without rescanning history.

Each batch commits its added and settled balances and the last assigned ids along with its changes. This state
is valid only while that commit is the latest, and is recomputed after a commit by any other job.
"""

from dataclasses import dataclass

from duecard.desk.balances import balances_of, incurred_by, outstanding, settled_by
from duecard.desk.decisions import Decisions
from duecard.desk.serving import GROWING_TABLES, Desk
from duecard.parallel import run_concurrently
from duecard.policy import Policy
from duecard.sources.warehouse import (
    Append,
    Change,
    JobTable,
    Replace,
    Snapshot,
    Update,
)

_BALANCES_TABLE = JobTable(
    "desk_balances", "member_id bigint, loan_id bigint, fine_id bigint"
)
_SETTLED_TABLE = JobTable("desk_settled", "loan_id bigint, fine_id bigint")

# Compaction interval: how often the balances table is rewritten to drop settled rows.
_BATCHES_PER_REWRITE = 32


@dataclass(frozen=True)
class BatchState:
    """State carried between consecutive batches of a `job`.

    With `fixed_horizon`, returns and payments can only reference loans and fines stored before
    the job's first batch, so outcomes are independent of batch boundaries. Otherwise, they can also
    reference records created by earlier batches, which a continuously running desk requires.
    """

    job: str
    fixed_horizon: bool

    def open_desk(self, snapshot: Snapshot, policy: Policy) -> Desk:
        library = snapshot.library
        checkpoint = snapshot.progress.get(self._progress_key, {})
        if self._is_current(snapshot):
            balances = outstanding(
                _BALANCES_TABLE.read(snapshot), _SETTLED_TABLE.read(snapshot)
            )
            last_ids = checkpoint["last_ids"]
        else:
            balances, last_ids = run_concurrently(
                snapshot.warehouse.spark,
                lambda: balances_of(library),
                lambda: library.last_ids(*GROWING_TABLES),
            )
        horizon = (
            (checkpoint.get("horizon") or last_ids) if self.fixed_horizon else None
        )
        return Desk(library, policy, horizon, balances, last_ids)

    def close_desk(
        self, snapshot: Snapshot, desk: Desk, decisions: Decisions
    ) -> Update:
        """Build the update to commit on top of `snapshot`: this batch's changes and the state for the next batch."""
        checkpoint = {
            "version": snapshot.version + 1,
            "last_ids": decisions.last_ids,
            "horizon": desk.horizon,
        }
        changes = decisions.changes(desk.library) | self._balance_changes(
            snapshot, desk, decisions
        )
        return Update(changes, {self._progress_key: checkpoint})

    def _balance_changes(
        self, snapshot: Snapshot, desk: Desk, decisions: Decisions
    ) -> dict[str, Change]:
        added = desk.balances.limit(0)
        settled = _SETTLED_TABLE.read(snapshot).limit(0)
        if decisions.kinds:
            added = incurred_by(decisions)
            settled = settled_by(decisions, desk.last_ids["fines"])
        if self._is_current(snapshot) and snapshot.version % _BATCHES_PER_REWRITE:
            return {
                _BALANCES_TABLE.name: Append(added),
                _SETTLED_TABLE.name: Append(settled),
            }
        balances = desk.balances.unionByName(added).orderBy("member_id")
        return {
            _BALANCES_TABLE.name: Replace(balances),
            _SETTLED_TABLE.name: Replace(settled),
        }

    def _is_current(self, snapshot: Snapshot) -> bool:
        return (
            snapshot.progress.get(self._progress_key, {}).get("version")
            == snapshot.version
        )

    @property
    def _progress_key(self) -> str:
        return f"handover:{self.job}"
