"""Multi-stage jobs that resume from a checkpoint after an interruption."""

import logging
from collections.abc import Callable, Mapping

from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_stages(
    warehouse: Warehouse,
    checkpoint_key: str,
    stages: Mapping[str, Callable[[Warehouse], object]],
) -> None:
    """Run stages in order, committing each atomically with a checkpoint under `checkpoint_key`.

    After an interruption, the next call resumes at the first incomplete stage. After a complete
    run, it restarts from the first stage, and each stage processes the data that has arrived since.
    """
    completed = warehouse.mark(checkpoint_key, [])
    if completed == list(stages):
        completed = []
    for name, run_stage in stages.items():
        if name not in completed:
            completed = [*completed, name]
            with warehouse.all_or_nothing():
                run_stage(warehouse)
                warehouse.publish({}, marks={checkpoint_key: completed})
            logger.info("%s: %s", checkpoint_key, name)
