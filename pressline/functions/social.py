"""Share counts under ``thread.social``."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressline.schemas import SHARE_NETWORKS


def _shares(network: str, thread: str = "thread") -> Column:
    return F.col(f"{thread}.social.{network}.shares")


def record_shares(thread: str = "thread") -> Column:
    """The six networks' shares added, a NULL leaf, network or social struct counting as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_shares(n, thread), F.lit(0)) for n in SHARE_NETWORKS])


def all_shares_present(thread: str = "thread") -> Column:
    """True when all six networks carry a non-NULL ``shares`` value."""
    return reduce(lambda a, b: a & b, [_shares(n, thread).isNotNull() for n in SHARE_NETWORKS])
