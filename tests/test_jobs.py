"""Test the batch jobs through the CLI: outputs, quarantine tables, reruns and crash recovery."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kithspark import cli
from kithspark.jobs import edge_lists, imports, ranks, site, suggestions, upkeep
from kithspark.jobs.phrases import PhraseCountStore
from kithspark.operators.graph import pagerank
from kithspark.plans.small import create_small_df
from kithspark.sinks import quarantine
from kithspark.sinks.quarantine import MalformedInputError, quarantine_table
from kithspark.sinks.table import Table
from kithspark.sources.cells import stored_profiles
from kithspark.sources.tables import SCHEMAS, load, table_path
from tests import odd_tables
from tests.helpers import (
    Stop,
    as_multiset,
    make_counts_df,
    make_edges_df,
    collect_as_dict,
    stop,
    write_text_files,
    read_output_lines,
)


def run(*args):
    cli.main([str(arg) for arg in args])


def read_quarantine(spark, output_dir, schema=quarantine.BAD_LINES):
    return quarantine_table(spark, str(output_dir), schema).read()


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def edge_files(tmp_path):
    return write_text_files(
        tmp_path / "edges",
        a=["1\t2", "1\t2", "1\t2\t", "2\t3", "no tab"],
        b=["1\t2", "3\t1"],
    )


@pytest.fixture
def count_files(tmp_path):
    return write_text_files(
        tmp_path / "counts", a=["ab\t7", "ac\t4", "a ab\t3", "a x\t1", "no tab"]
    )


def test_count_phrases_writes_counts_and_refuses_to_overwrite(spark, tmp_path, out):
    corpus = write_text_files(tmp_path / "text", a=["A b.", ""], b=["a"])
    run("count-phrases", corpus, out)
    assert read_output_lines(out) == ["a\t2", "a b\t1", "b\t1"]
    with pytest.raises(FileExistsError):
        run("count-phrases", corpus, out)


@pytest.mark.parametrize("options, followers", [([], 4), (["--distinct"], 2)])
def test_follower_counts(spark, edge_files, out, options, followers):
    run("count-followers", edge_files, out, *options)
    assert read_output_lines(out) == ["1\t1", f"2\t{followers}", "3\t1"]
    [(file_name, *rest)] = read_quarantine(spark, out).collect()
    assert file_name.endswith("/a.txt") and rest == ["no tab", "no_tab"]
    with pytest.raises(FileExistsError):
        run("count-followers", edge_files, out, *options)


@pytest.mark.parametrize(
    "command",
    [
        "count-followers",
        "rank-users",
        "import-edges",
        "build-completions",
        "build-next-words",
    ],
)
def test_strict_mode_fails_on_malformed_line_and_writes_only_quarantine(
    spark, edge_files, out, command
):
    with pytest.raises(MalformedInputError):
        run(command, edge_files, out, "--strict")
    assert [path.name for path in out.iterdir()] == ["_quarantine"]


def test_validation_report_matches_quarantine(spark, odd_dir, out):
    run("validate-counts", odd_dir, out)
    report_df = (
        Table(spark, str(out), "status string, n_lines bigint")
        .read()
        .filter("status != 'ok'")
    )
    assert collect_as_dict(
        read_quarantine(spark, out).groupBy("fault").count()
    ) == collect_as_dict(report_df.groupBy("status").sum())
    with pytest.raises(MalformedInputError):
        run("validate-counts", odd_dir, out, "--strict")


def test_model_builds_share_one_table_and_are_idempotent(spark, count_files, out):
    for _ in range(2):
        run("build-completions", count_files, out, "--top", 2)
        run("build-next-words", count_files, out, "--threshold", 0, "--top", 1)
        cells_df = (
            suggestions.cell_table(spark, str(out))
            .read()
            .select("lookup_key", "suggestion", "score")
        )
        assert as_multiset(cells_df) == as_multiset(
            [("a", "ab", 0.75), ("a", "ac", 4.0)]
        )
        assert read_quarantine(spark, out).count() == 1


def test_new_build_upserts_cells_and_keeps_stale_cells_until_purged(spark, out):
    suggestions.publish_build(
        make_counts_df(spark, {"a ab": 3, "ac": 1}), str(out), "old"
    )
    for _ in range(2):
        suggestions.publish_build(make_counts_df(spark, {"ab": 5}), str(out), "new")
        cells_df = (
            suggestions.cell_table(spark, str(out))
            .read()
            .select("suggestion", "build", "kind")
        )
        assert as_multiset(cells_df) == as_multiset(
            [("ab", "new", "prefix"), ("ac", "old", "prefix")]
        )
    run("purge-suggestions", out, "old")
    assert [
        row.suggestion
        for row in suggestions.cell_table(spark, str(out)).read().collect()
    ] == ["ab"]


def test_build_suggestions_skips_completed_stages(spark, tmp_path, out, monkeypatch):
    args = [
        write_text_files(tmp_path / "text", a=["ab c"] * 3),
        tmp_path / "counts",
        out,
    ]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "replace", stop)
        run("build-suggestions", *args)
    assert read_output_lines(tmp_path / "counts") == ["ab\t3", "ab c\t3", "c\t3"]

    monkeypatch.setattr(suggestions, "count_phrases", stop)
    run("build-suggestions", *args)
    run("build-suggestions", *args)
    table = Table(spark, str(out), suggestions.MODEL_ROWS)
    assert as_multiset(table.read()) == as_multiset(
        [("a", "prefix", 1, "ab", 3, 3.0), ("ab", "next", 1, "c", 3, 1.0)]
    )
    assert table.superseded() == []
    run("build-suggestions", *args, "--threshold", 3)
    assert table.read().count() == 1


def test_build_suggestions_rejects_counts_from_different_corpus(spark, tmp_path, out):
    first_corpus = write_text_files(tmp_path / "a", a=["apple"])
    second_corpus = write_text_files(tmp_path / "z", a=["zebra"])
    run("build-suggestions", first_corpus, tmp_path / "counts", out)
    write_text_files(tmp_path / "a", b=["pear"])
    for corpus in (second_corpus, first_corpus):
        with pytest.raises(FileExistsError, match="counts of other text"):
            run("build-suggestions", corpus, tmp_path / "counts", out)


def test_files_are_merged_into_counts_exactly_once(
    spark, tmp_path, count_files, out, monkeypatch
):
    corpus = write_text_files(tmp_path / "text", a=["ab"])
    run("load-counts", count_files, out)
    run("merge-text", corpus, out)
    write_text_files(tmp_path / "text", b=["ab", "new"])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "append", stop)
        run("merge-text", corpus, out)
    run("merge-text", corpus, out)
    run("merge-text", corpus, out)
    run("load-counts", count_files, out)
    words_df = PhraseCountStore(spark, str(out)).read().filter("phrase NOT LIKE '% %'")
    assert as_multiset(words_df) == as_multiset(
        [("ab", 7, 2, 9), ("ac", 4, 0, 4), ("new", 0, 1, 1)]
    )
    # Each commit contains only its own phrases and file name, and the reruns wrote nothing.
    assert [
        spark.read.parquet(str(commit_dir)).count()
        for commit_dir in sorted(out.iterdir())
    ] == [5, 2, 3]


@pytest.fixture
def iterations(monkeypatch):
    """Record each PageRank iteration started, and crash on the first attempt at iteration 6."""
    started, original_advance = [], pagerank.advance

    def recording_advance(graph, ranking, *args, **totals):
        started.append(ranking.iteration + 1)
        if started == [1, 2, 3, 4, 5, 6]:
            raise Stop
        return original_advance(graph, ranking, *args, **totals)

    monkeypatch.setattr(pagerank, "advance", recording_advance)
    return started


def test_rank_users_resumes_from_checkpoint(spark, tmp_path, out, iterations):
    edge_files = write_text_files(
        tmp_path / "edges", a=["a\tb", "b\tc", "c\ta", "c\td", "e\ta"]
    )
    with pytest.raises(Stop):
        run("rank-users", edge_files, out)
    resumed = collect_as_dict(ranks.rank_users(spark, edge_files, str(out)))
    assert iterations[6:] == [5, 6, 7, 8, 9, 10]
    uninterrupted = collect_as_dict(
        ranks.rank_users(spark, edge_files, str(tmp_path / "unbroken"))
    )
    assert resumed == pytest.approx(uninterrupted, rel=1e-12)
    with pytest.raises(FileExistsError):
        run("rank-users", edge_files, out)


def test_rank_until_converged_resumes_only_for_same_graph(spark, out, iterations):
    follows_df = make_edges_df(spark, [(1, 2)])
    with pytest.raises(Stop):
        ranks.rank_until_converged(follows_df, str(out))
    converged = collect_as_dict(ranks.rank_until_converged(follows_df, str(out)))
    assert iterations[6] == 5 and converged == pytest.approx(
        {1: 2 / 2.85, 2: 3.7 / 2.85}, rel=0.001
    )
    iterations.clear()
    ranks.rank_until_converged(make_edges_df(spark, [(1, 2), (2, 1)]), str(out))
    assert iterations == [1]


def test_rank_until_converged_can_switch_to_frontier_at_checkpoint(
    spark, out, monkeypatch
):
    monkeypatch.setattr(pagerank, "EXTRAPOLATE_AT", ranks.CHECKPOINT_INTERVAL - 1)
    monkeypatch.setattr(pagerank, "FRONTIER_SHARE", 1)
    converged = collect_as_dict(
        ranks.rank_until_converged(make_edges_df(spark, [(1, 2)]), str(out))
    )
    assert converged == pytest.approx({1: 2 / 2.85, 2: 3.7 / 2.85}, rel=0.001)


def test_refresh_ranks_is_idempotent(spark, out):
    ranks.store_ranks(make_edges_df(spark, [(1, 2)]), str(out), iterations=1)
    follows_df = make_edges_df(spark, [(1, 2), (2, 3)])
    refreshed_df = ranks.refresh_ranks(follows_df, str(out))
    assert collect_as_dict(refreshed_df.drop("new_rank")) == pytest.approx(
        {1: 0.575, 2: 1.425, 3: None}
    )
    assert as_multiset(
        ranks.refresh_ranks(follows_df.union(follows_df), str(out))
    ) == as_multiset(refreshed_df)


def test_import_edges_is_idempotent(spark, edge_files, out):
    for _ in range(2):
        run("import-edges", edge_files, out)
        edges_df = Table(spark, str(out), edge_lists.IMPORTED_EDGES_SCHEMA).read()
        assert as_multiset(edges_df) == as_multiset(
            [(1, 2, 4, 2), (2, 3, 1, 1), (3, 1, 1, 1)]
        )
        assert read_quarantine(spark, out).count() == 1


def test_import_posts_partitions_by_day_and_quarantines_malformed_posts(
    spark, tmp_path, out
):
    dated_post = '{"pid":1,"uid":2,"timestamp":"2025-01-02 03:04:05","app":{}}'
    # The last two documents are intentionally malformed.
    export = write_text_files(
        tmp_path / "export",
        a=[dated_post, dated_post, '{"pid":2}', '{"pid":3,"content":"cut', "{}"],
    )
    for _ in range(2):
        run("import-posts", export, out)
        posts_df = imports.post_table(spark, str(out)).read()
        assert collect_as_dict(posts_df.select("pid", "doc")) == {
            1: dated_post,
            2: '{"pid":2}',
        }
        assert collect_as_dict(
            posts_df.selectExpr("pid", "variant_get(body, '$.uid', 'int')")
        ) == {1: 2, 2: None}
        errors_df = read_quarantine(spark, out, quarantine.BAD_DOCUMENTS).select(
            "fault"
        )
        assert as_multiset(errors_df) == as_multiset(
            [("not_a_json_object",), ("no_pid",)]
        )
    assert len(list(out.glob("*/posted_on=2025-01-02"))) == 1


def test_quarantine_retains_malformed_posts_from_earlier_exports(spark, out):
    first = [(1, "{}"), (2, "{"), (None, "{}")]
    second = [(3, "{}"), (4, "{")]
    for export in (first, second, first):
        rows = [(pid, 7, None, doc, None) for pid, doc in export]
        posts_df = imports.import_posts(
            create_small_df(spark, rows, SCHEMAS["posts"]), str(out)
        )
    assert as_multiset(posts_df.select("pid")) == as_multiset([(1,), (3,)])
    assert as_multiset(
        read_quarantine(spark, out, quarantine.BAD_DOCUMENTS).select("pid")
    ) == as_multiset([(2,), (4,), (None,)])


def test_purge_recovers_from_crash_preserves_other_data_and_is_idempotent(
    spark, odd_dir, out, monkeypatch
):
    def read_cleaned(name):
        store = upkeep.cleaned_store(spark, str(out), name)
        return load(spark, odd_dir, name) if name == "accounts" else store.read()

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setitem(upkeep._PURGE_FUNCTIONS, "posts", stop)
        run("purge-accounts", odd_dir, out)
    assert not (out / "report").exists() and read_cleaned("posts").isEmpty()
    run("purge-accounts", odd_dir, out)
    assert upkeep.purge_closed_accounts(
        site.Stores(read_cleaned), f"{out}-again"
    ).isEmpty()

    retained_ids = {None, *(row[0] for row in odd_tables.ROWS["accounts"])}
    follows = [
        row
        for row in odd_tables.ROWS["follow_edges"]
        if retained_ids.issuperset(row[:2])
    ]
    assert as_multiset(read_cleaned("follow_edges")) == as_multiset(follows)
    posts = [row for row in odd_tables.ROWS["posts"] if row[1] in retained_ids]
    assert as_multiset(read_cleaned("posts").drop("doc")) == as_multiset(
        (*row[:3], row[4]) for row in posts
    )
    docs = dict(read_cleaned("posts").select("pid", "doc").collect())
    expected = json.loads(odd_tables.EDGE_CASE_COMMENTS)
    del expected["comments"][8], expected["comments"][0]
    assert all(docs[row[0]] == row[3] for row in posts if row[0] < 1000)
    assert (
        json.loads(docs[1000]) == expected
        and "1.50" in docs[1000]
        and "1e2" in docs[1000]
    )


def test_search_posts_uses_stored_index(spark, tmp_path, out):
    now = datetime(2025, 1, 1)
    posts = [
        (1, 7, "a", '{"content":"Ant\\nhill"}', now),
        (2, 7, "b", '{"content":"anthem"}', now),
    ]
    typed_inputs = [
        (1, None, "ant", now),
        (2, None, "ant ", now),
        (3, None, "hill an", now),
        (4, None, "an h", now),
    ]
    data_dir = odd_tables.write_data_dir(
        tmp_path, {"posts": posts, "typed_inputs": typed_inputs}
    )
    search_args = (
        "search-posts",
        table_path(data_dir, "typed_inputs"),
        tmp_path / "index",
        out,
    )
    with pytest.raises(FileNotFoundError):
        run(*search_args)
    run("index-posts", data_dir, tmp_path / "index")
    run(*search_args)
    result_df = Table(spark, str(out), "input_id bigint, pos bigint, pid bigint").read()
    assert as_multiset(result_df) == as_multiset(
        [(1, 1, 2), (1, 2, 1), (2, 1, 1), (3, 1, 1)]
    )


@pytest.mark.parametrize("file_format, options", [("orc", {}), ("csv", {"sep": "|"})])
def test_import_accounts_reads_configured_format(
    spark, tmp_path, out, file_format, options
):
    source = {
        "path": str(tmp_path / "users"),
        "format": file_format,
        "options": options,
    }
    accounts_df = create_small_df(
        spark, [(1, "made-up password", "Ann", None)], SCHEMAS["accounts"]
    )
    accounts_df.write.save(source["path"], file_format, **options)
    (tmp_path / "sources.json").write_text(json.dumps({"accounts": source}))
    run("import-accounts", tmp_path, out, "--sources", tmp_path / "sources.json")
    assert Table(spark, str(out), imports.PROFILES_SCHEMA).read().collect() == [
        (1, "Ann", None, 1, False)
    ]


def test_import_cells_quarantines_edges_with_missing_endpoint(spark, odd_dir, out):
    run("import-cells", odd_dir, out)
    incomplete_df = read_quarantine(spark, out, quarantine.BAD_EDGE_CELLS)
    error_types_df = incomplete_df.selectExpr(
        "follower IS NULL", "followee IS NULL", "fault"
    ).distinct()
    assert as_multiset(error_types_df) == as_multiset(
        [(True, False, "no_follower"), (False, True, "no_followee")]
    )


def test_import_accounts_drops_password_column(spark, odd_dir, out):
    run("import-accounts", odd_dir, out)
    assert spark.read.parquet(f"{out}/0*").columns == [
        "user_id",
        "name",
        "profile",
        "n_rows",
        "conflicting",
    ]


def test_sync_profiles_is_idempotent(spark, odd_dir, out):
    accounts_df = load(spark, odd_dir, "accounts")
    cells_df = load(spark, odd_dir, "profile_cells")
    future_cells_df = cells_df.withColumn(
        "written_at", cells_df.written_at + F.expr("INTERVAL 100 YEARS")
    )
    first_sync_df = imports.sync_profiles(accounts_df, future_cells_df, str(out))
    assert {row.action for row in first_sync_df.collect()} >= {
        "insert",
        "update",
        "kept",
    }
    stored_df = stored_profiles(imports.profile_store(spark, str(out)).read())
    assert as_multiset(stored_df) == as_multiset(
        first_sync_df.drop("action").dropna("all", subset=["name", "profile"])
    )
    second_sync_df = imports.sync_profiles(accounts_df, future_cells_df, str(out))
    assert {row.action for row in second_sync_df.collect()} == {"same", "kept"}


def test_answer_requests_reads_from_directory(spark, odd_dir, out):
    run("answer-requests", table_path(odd_dir, "site_requests"), odd_dir, out)
    statuses = {
        row.status for row in site.request_log(spark, str(out)).read().collect()
    }
    assert statuses == {"ok", "unauthorized", "not_found", "bad_request"}


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert (
        "follower_growth\n    Track every user's follower count day by day."
        in capsys.readouterr().out
    )


def test_rank_and_profile_maintenance_jobs_read_from_data_dir(spark, tmp_path):
    now = datetime(2025, 1, 1)
    tables = {
        "follow_edges": [(1, 2, now, now), (2, 1, now, now)],
        "accounts": [(1, None, "Ann", None)],
    }
    data_dir = odd_tables.write_data_dir(tmp_path, tables)
    run("settle-ranks", data_dir, tmp_path / "settled")
    converged_df = Table(
        spark, f"{tmp_path}/settled", "user_id bigint, user_rank double"
    ).read()
    assert collect_as_dict(converged_df) == pytest.approx({1: 1, 2: 1})
    for _ in range(2):
        run("refresh-ranks", data_dir, tmp_path / "ranks")
    refreshed_df = ranks.rank_table(spark, f"{tmp_path}/ranks").read()
    assert collect_as_dict(refreshed_df.drop("new_rank")) == pytest.approx({1: 1, 2: 1})
    run("sync-profiles", data_dir, tmp_path / "store")
    cells_df = imports.profile_store(spark, f"{tmp_path}/store").read()
    assert as_multiset(stored_profiles(cells_df)) == as_multiset([("1", "Ann", None)])


def test_query_writes_result_to_output_dir(spark, odd_dir, out):
    run("query", "threshold_sweep", odd_dir, out)
    assert spark.read.parquet(str(out)).count() == 28
