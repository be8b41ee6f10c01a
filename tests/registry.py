"""The library's query functions by name (the tests' own table, independent of any entry module)."""

from arrearskit.operators import models
from arrearskit.plans import jobs
from arrearskit.streaming import jobs as stream_jobs


def _collect() -> dict:
    table = {}
    for module in (jobs, stream_jobs, models):
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                table[attr[: -len("_job")]] = getattr(module, attr)
    return table


QUERY_FUNCTIONS = _collect()
