"""Tests for releasing memory between the steps of a job."""

import platform

import pytest

from tests.support import assert_same_rows
from tillwise.llm import memory


def test_materialize_preserves_rows(spark):
    assert_same_rows(
        memory.materialize_and_release_memory(spark.range(3).distinct()),
        [(0,), (1,), (2,)],
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc has a heap that Java can trim"
)
def test_trims_native_heap(spark):
    assert memory.release_session_memory(spark)


@pytest.mark.parametrize(
    "name, unknown",
    [("DIAGNOSTICS", "tillwise:type=Absent"), ("TRIM_NATIVE_HEAP", "noSuchTrim")],
)
def test_unsupported_heap_trim_does_not_raise(spark, monkeypatch, name, unknown):
    monkeypatch.setattr(memory, name, unknown)
    assert not memory.release_session_memory(spark)
