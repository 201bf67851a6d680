import pytest

from claimloom.llm.blocks import BLOCK_BYTES_SETTING
from claimloom.llm.tallies import FAN_OUT_SETTING
from claimloom.session import changed_settings


@pytest.fixture
def tiny_blocks(spark):
    """Reduce the block size so that even small inputs span many blocks."""
    with changed_settings(spark, {BLOCK_BYTES_SETTING: "8000"}):
        yield


@pytest.fixture(params=["direct", "relayed"])
def either_route(request, spark):
    """Shuffle counts to their buckets either directly or in multiple stages, as for a very large corpus."""
    with changed_settings(
        spark, {FAN_OUT_SETTING: "1"} if request.param == "relayed" else {}
    ):
        yield
