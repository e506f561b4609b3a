from functools import partial

import pytest

from tallyfield.session import concurrently
from tallyfield.sources import documents
from tallyfield.sources.commit_log import CommitLog


@pytest.mark.parametrize("has_links", [True, False])
def test_create_document_does_not_overwrite_or_leave_temp_files(
    spark, tmp_path, monkeypatch, has_links
):
    if not has_links:
        monkeypatch.setattr(documents, "_linked", lambda *paths: False)
    path = tmp_path / "a folder" / "note.json"
    assert [
        documents.create_document(spark, str(path), content)
        for content in ("first", "second")
    ] == [True, False]
    assert documents.read_document(spark, str(path)) == "first"
    assert not [file for file in path.parent.iterdir() if "draft" in file.name]


def test_finds_latest_version_at_every_log_length(spark, tmp_path):
    log = CommitLog(spark, f"{tmp_path}/log")
    for version in range(18):
        assert log.latest() == log.commit(lambda read_version: None) == version
        assert log.commit(lambda read_version: {"after": read_version}) == version + 1


def test_concurrent_commits_are_serialized_without_lost_updates(spark, tmp_path):
    def append_writer_id(writer_id):
        return log.commit(
            lambda version: [*(log.read(version) if version else []), writer_id]
        )

    log = CommitLog(spark, str(tmp_path))
    versions = concurrently(
        spark, [partial(append_writer_id, writer_id) for writer_id in range(32)]
    )
    assert sorted(versions) == list(range(1, 33))
    assert [log.read(32)[version - 1] for version in versions] == list(range(32))
