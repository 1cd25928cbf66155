"""Grading recorded program outputs.

The grader itself (compile, run) happens elsewhere; its outcomes arrive as two
tables: ``runs`` (one row per program run: solution, test, merged output,
exit code) and ``builds`` (one row per failed build). These operators turn
them into per-test results and per-solution verdicts.

Plan shape (all built-in expressions, no Python UDF):

* tests are numbered per challenge and their expected output is trimmed once,
  before any fan-out;
* runs are collapsed to one chosen run per (solution, test) with a partial
  (map-side) aggregation, then judged against the trimmed expected output; the
  judged rows carry only ids, the exit code and a boolean;
* solutions are paired with their challenge's tests (ids only) and left-joined
  to the judged runs; a window per solution (one solution's pairs) finds the
  first run error.

The hot keys (the warm-up challenge and its single test) meet AQE's skew-join
splitting in the two joins keyed by them; every later step is keyed by
solution, which is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from judgeframe.functions.labels import COMPILE_ERROR_PREFIX, build_error_message
from judgeframe.functions.text import mismatch_offsets, trim_ws, whitespace_sql
from judgeframe.operators.ranking import rank_within
from judgeframe.schemas import SUPPORTED_LANGUAGES


def supported_language(language: Column | str = "language") -> Column:
    """True when the language is exactly go, c, cpp or rust (never null)."""
    c = F.col(language) if isinstance(language, str) else language
    return F.coalesce(c.isin(*SUPPORTED_LANGUAGES), F.lit(False))


def test_name(test_index: Column | str = "test_index") -> Column:
    """'Test #' followed by the zero-based test index."""
    c = F.col(test_index) if isinstance(test_index, str) else test_index
    return F.concat(F.lit("Test #"), c.cast("string"))


def number_tests(challenge_tests: DataFrame) -> DataFrame:
    """``(test_id, challenge_id, test_index, name)``: zero-based position by id
    within the challenge.

    Uses the distributed ranking, so a challenge with very many tests is
    spread over several tasks rather than held by one.
    """
    ranked = rank_within(challenge_tests.select("id", "challenge_id"), ["challenge_id"], ["id"], name="__pos")
    return ranked.select(
        F.col("id").alias("test_id"),
        "challenge_id",
        (F.col("__pos") - 1).cast("int").alias("test_index"),
    ).withColumn("name", test_name())


def clean_runs(runs: DataFrame) -> DataFrame:
    """One run per (solution_id, test_id): the latest ``recorded_at``, ties to
    the larger exit code, then the byte-wise larger output.

    ``n_rows`` counts the key's rows and ``n_distinct`` its distinct full
    rows. Exact repeats are folded first, so retries and redeliveries cost one
    row each before the key-level aggregation.
    """
    full = runs.groupBy("solution_id", "test_id", "output", "exit_code", "recorded_at").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    rank_key = F.struct("recorded_at", "exit_code", "output")
    kept = F.struct("output", "exit_code", "recorded_at")
    agg = full.groupBy("solution_id", "test_id").agg(
        F.max_by(kept, rank_key).alias("__kept"),
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
    return agg.select(
        "solution_id", "test_id",
        F.col("__kept.output").alias("output"),
        F.col("__kept.exit_code").alias("exit_code"),
        F.col("__kept.recorded_at").alias("recorded_at"),
        "n_rows", "n_distinct",
    )


def chosen_runs(runs: DataFrame) -> DataFrame:
    """``(solution_id, test_id, output, exit_code)``: the run chosen per key (see ``clean_runs``)."""
    rank_key = F.struct("recorded_at", "exit_code", "output")
    kept = F.struct("output", "exit_code")
    return (
        runs.groupBy("solution_id", "test_id")
        .agg(F.max_by(kept, rank_key).alias("__kept"))
        .select("solution_id", "test_id",
                F.col("__kept.output").alias("output"), F.col("__kept.exit_code").alias("exit_code"))
    )


def judge_runs(chosen: DataFrame, challenge_tests: DataFrame, with_mismatches: bool = False) -> DataFrame:
    """``(solution_id, test_id, exit_code, pass)`` for chosen runs of existing tests.

    The expected output is trimmed once per test; the output text does not
    travel past this join. With ``with_mismatches``, failing runs also carry
    ``mismatches``, their first five differing bytes, found in the same pass.
    """
    expected = challenge_tests.select(F.col("id").alias("test_id"), trim_ws("expected_output").alias("__exp"))
    passed = trim_ws("output") == F.col("__exp")
    cols = ["solution_id", "test_id", "exit_code", passed.alias("pass")]
    if with_mismatches:
        cols.append(F.when(~passed, mismatch_offsets("output", "__exp")).alias("mismatches"))
    return chosen.join(expected, "test_id").select(*cols)


def graded_pairs(solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame,
                 with_mismatches: bool = False) -> DataFrame:
    """Every solution paired with every numbered test of its challenge, with its
    chosen run's exit code and pass flag (null without a run), and
    ``first_error``: the solution's smallest test_index whose run erred.

    Builds and language are not consulted here. The result is partitioned by
    solution_id, so per-solution aggregates over it need no further shuffle.
    """
    numbered = number_tests(challenge_tests)
    pairs = solutions.select(F.col("id").alias("solution_id"), "challenge_id").join(
        numbered.select("test_id", "challenge_id", "test_index"), "challenge_id"
    )
    judged = judge_runs(chosen_runs(runs), challenge_tests, with_mismatches)
    err = F.coalesce(F.col("exit_code") != 0, F.lit(False))
    g = pairs.join(judged, ["solution_id", "test_id"], "left").withColumn("error", err)
    # One pass: a window per solution finds its first error. A window group is
    # one solution's own pairs (one row per test of its challenge), never more
    # than that solution's results.
    w = Window.partitionBy("solution_id")
    return g.withColumn("first_error", F.min(F.when(F.col("error"), F.col("test_index"))).over(w)).withColumn(
        "before_error", F.col("first_error").isNull() | (F.col("test_index") < F.col("first_error"))
    )


def stop_at_first_error(solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame) -> DataFrame:
    """Each solution's tests before its first run error (ignoring builds and language)."""
    g = graded_pairs(solutions, challenge_tests, runs)
    return g.where("before_error").select(
        "solution_id", "test_id", "test_index", F.col("first_error").isNotNull().alias("errored")
    )


def _build_flags(builds: DataFrame) -> DataFrame:
    """Per solution: any compile error, any build row, and the compile message
    (byte-wise smallest when several)."""
    compile_err = F.col("error").startswith(COMPILE_ERROR_PREFIX)
    return builds.groupBy("solution_id").agg(
        F.bool_or(compile_err).alias("compile_error"),
        F.min(F.when(compile_err, build_error_message("error"))).alias("compile_message"),
    )


def _results_from(g: DataFrame, valid: DataFrame) -> DataFrame:
    return g.where("before_error").join(valid, "solution_id", "left_semi").select(
        "solution_id", "test_id", "test_index", test_name().alias("name"), "pass"
    )


def gradable_solutions(solutions: DataFrame, builds: DataFrame) -> DataFrame:
    """Ids of solutions that get graded: supported language and no build row."""
    return (
        solutions.where(supported_language("language"))
        .select(F.col("id").alias("solution_id"))
        .join(builds.select("solution_id"), "solution_id", "left_anti")
    )


def grade_outputs(solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame,
                  builds: DataFrame) -> DataFrame:
    """Per-test results ``(solution_id, test_id, test_index, name, pass)``.

    Tests run in order and stop at the first run error, whose test has no row;
    a solution with a failed build or an unsupported language has no rows;
    ``pass`` is null for a test without a run.
    """
    g = graded_pairs(solutions, challenge_tests, runs)
    return _results_from(g, gradable_solutions(solutions, builds))


def _solution_stats(g: DataFrame) -> DataFrame:
    first = F.min(F.when(F.col("error"), F.struct("test_index", "exit_code")))
    kept = F.col("before_error")
    return g.groupBy("solution_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tests"),
        F.count_if(kept & F.coalesce(F.col("pass"), F.lit(False))).cast("bigint").alias("n_passed_all"),
        F.bool_or(kept & (F.col("pass") == F.lit(False))).alias("any_fail"),
        F.bool_or(kept & F.col("pass").isNull()).alias("any_missing"),
        first.alias("first_err"),
    )


def verdict_frame(solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame,
                  builds: DataFrame, pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-test results and a per-solution frame with everything verdicts need.

    Both come from one solution-partitioned plan (``graded_pairs``, or
    ``pairs`` when already computed): the per-solution aggregate reuses that
    partitioning, so it adds no shuffle.
    """
    g = pairs if pairs is not None else graded_pairs(solutions, challenge_tests, runs)
    stats = _solution_stats(g)
    flags = _build_flags(builds)
    sol = solutions.select(F.col("id").alias("solution_id"), "language")
    frame = sol.join(stats, "solution_id", "left").join(flags, "solution_id", "left")
    frame = frame.select(
        "solution_id",
        "language",
        supported_language("language").alias("supported"),
        F.coalesce("compile_error", F.lit(False)).alias("compile_error"),
        F.col("compile_error").isNotNull().alias("has_build"),
        "compile_message",
        F.coalesce("n_tests", F.lit(0)).cast("bigint").alias("n_tests"),
        F.coalesce("n_passed_all", F.lit(0)).cast("bigint").alias("n_passed_all"),
        F.coalesce("any_fail", F.lit(False)).alias("any_fail"),
        F.coalesce("any_missing", F.lit(False)).alias("any_missing"),
        "first_err",
    )
    graded = F.col("supported") & ~F.col("has_build")
    status = (
        F.when(~F.col("supported") | F.col("compile_error"), F.lit("runtime_error"))
        .when(F.col("has_build"), F.lit("pending"))
        .when(F.col("first_err").isNotNull(), F.lit("runtime_error"))
        .when(F.col("any_fail"), F.lit("wrong_answer"))
        .when((F.col("n_tests") == 0) | F.col("any_missing"), F.lit("pending"))
        .otherwise(F.lit("accepted"))
    )
    frame = frame.withColumn("status", status).withColumn(
        "n_passed", F.when(graded, F.col("n_passed_all")).otherwise(F.lit(0)).cast("bigint")
    )
    results = _results_from(g, gradable_solutions(solutions, builds))
    return results, frame


def submission_verdicts(solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame,
                        builds: DataFrame) -> DataFrame:
    """``(solution_id, n_tests, n_passed, status)`` for every solution.

    First match wins: unsupported language or a compile error gives
    runtime_error; another build failure gives pending; a chosen run with a
    non-zero exit code gives runtime_error; a failed test gives wrong_answer;
    no tests or a test without a run gives pending; otherwise accepted.
    """
    _, frame = verdict_frame(solutions, challenge_tests, runs, builds)
    return frame.select("solution_id", "n_tests", "n_passed", "status")


def runtime_info(frame: DataFrame) -> Column:
    """The runtime information stored with a graded solution's status."""
    return (
        F.when(~F.col("supported"), F.concat(F.lit("unsupported language: "), F.col("language")))
        .when(F.col("compile_error"), F.col("compile_message"))
        # A program that could not be built has no run errors, whatever was recorded.
        .when(F.col("has_build"), F.lit(None))
        .when(
            F.col("first_err").isNotNull(),
            F.concat(
                F.lit("Error running test #"), F.col("first_err.test_index").cast("string"),
                F.lit(": exit status "), F.col("first_err.exit_code").cast("string"),
            ),
        )
    )


def output_mismatches(solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame,
                      builds: DataFrame) -> DataFrame:
    """For each failed test, the first five differing byte offsets of the
    trimmed output and expected output ``(solution_id, test_id, offset, got,
    expected)``. The offsets are found while the runs are judged, so the
    texts are read once."""
    g = graded_pairs(solutions, challenge_tests, runs, with_mismatches=True)
    failed = g.where(F.col("before_error") & (F.col("pass") == F.lit(False))).join(
        gradable_solutions(solutions, builds), "solution_id", "left_semi"
    )
    return failed.select("solution_id", "test_id", F.explode("mismatches").alias("m")).select(
        "solution_id", "test_id", "m.offset", "m.got", "m.expected"
    )


def outputs_match_runs(runs: DataFrame, challenge_tests: DataFrame) -> DataFrame:
    """Every run of an existing test with ``match``: trimmed output equals trimmed expected output."""
    expected = challenge_tests.select(F.col("id").alias("test_id"), trim_ws("expected_output").alias("__exp"))
    return runs.join(expected, "test_id").select(
        "solution_id", "test_id", "recorded_at", (trim_ws("output") == F.col("__exp")).alias("match")
    )


def expand_submission_tests(solutions: DataFrame, challenge_tests: DataFrame) -> DataFrame:
    """The runner's work list: each solution with each test of its challenge, in test order."""
    # Tests get their inputs before they meet the solutions, so code is shuffled once.
    inputs = challenge_tests.select(F.col("id").alias("test_id"), "input_data")
    numbered = number_tests(challenge_tests).select("test_id", "challenge_id", "test_index").join(inputs, "test_id")
    submitted = solutions.select(F.col("id").alias("solution_id"), "challenge_id", "language", "code")
    return submitted.join(numbered, "challenge_id").select(
        "solution_id", "test_id", "test_index", "language", "code", "input_data"
    )


def label_results(results: DataFrame) -> DataFrame:
    """Result rows as the result table shows them: name and Pass / Fail."""
    return results.select(
        "solution_id", "test_id", "name",
        F.when(F.col("pass"), F.lit("Pass")).otherwise(F.lit("Fail")).alias("label"),
    )


def classify_build_errors(builds: DataFrame) -> DataFrame:
    """Each build failure as a user ``compile`` error with its message, or a ``system`` error."""
    compile_err = F.col("error").startswith(COMPILE_ERROR_PREFIX)
    return builds.select(
        "solution_id",
        F.when(compile_err, F.lit("compile")).otherwise(F.lit("system")).alias("kind"),
        build_error_message("error").alias("message"),
    )


def derive_completions(solutions: DataFrame, accepted: Column | None = None) -> DataFrame:
    """One completion per (user, challenge) over accepted solutions: the first
    completion time and the earliest accepted solution (ties to the smallest id).

    ``accepted`` defaults to the stored status being exactly 'accepted'.
    Both aggregates combine map-side, so a hot user or challenge stays cheap.
    """
    cond = accepted if accepted is not None else (F.col("status") == F.lit("accepted"))
    return (
        solutions.where(cond)
        .groupBy("user_id", "challenge_id")
        .agg(
            F.min("created_at").cast("bigint").alias("completed_at"),
            F.min(F.struct("created_at", "id")).alias("__best"),
        )
        .select("user_id", "challenge_id", "completed_at", F.col("__best.id").cast("bigint").alias("best_solution_id"))
    )


def merge_completions(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Upsert derived completions into the stored ones.

    Keys only stored stay; keys only derived are inserted; for keys in both
    the earlier completion time wins, and the derived best solution replaces
    the stored one when it is strictly earlier or the stored one is null.
    Merging the result again changes nothing.
    """
    s = stored.select(
        "user_id", "challenge_id",
        F.col("completed_at").alias("s_at"), F.col("best_solution_id").alias("s_best"),
    )
    d = derived.select(
        "user_id", "challenge_id",
        F.col("completed_at").alias("d_at"), F.col("best_solution_id").alias("d_best"),
    )
    m = s.join(d, ["user_id", "challenge_id"], "full_outer")
    take_derived = F.col("s_at").isNull() | (
        F.col("d_at").isNotNull() & ((F.col("d_at") < F.col("s_at")) | F.col("s_best").isNull())
    )
    return m.select(
        "user_id", "challenge_id",
        F.when(F.col("s_at").isNull(), F.col("d_at"))
        .when(F.col("d_at").isNull(), F.col("s_at"))
        .otherwise(F.least("s_at", "d_at")).cast("bigint").alias("completed_at"),
        F.when(take_derived, F.col("d_best")).otherwise(F.col("s_best")).cast("bigint").alias("best_solution_id"),
    )


def challenge_acceptance(challenges: DataFrame, solutions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per challenge: stored solutions, graded-accepted ones, and distinct solvers."""
    acc = verdicts.where(F.col("status") == "accepted").select("solution_id", F.lit(True).alias("__acc"))
    sol = solutions.select(F.col("id").alias("solution_id"), "challenge_id", "user_id").join(
        acc, "solution_id", "left"
    )
    # Two combinable aggregations instead of a distinct count (which Spark
    # would expand): per (challenge, user), then per challenge.
    per_user = sol.groupBy("challenge_id", "user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col("__acc").isNotNull()).alias("__acc_n")
    )
    per = per_user.groupBy("challenge_id").agg(
        F.sum("__n").alias("submissions"),
        F.sum("__acc_n").alias("accepted"),
        F.count_if(F.col("__acc_n") > 0).alias("solvers"),
    )
    return challenges.select(F.col("id").alias("challenge_id")).join(per, "challenge_id", "left").select(
        "challenge_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("submissions", "accepted", "solvers")],
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what grade_outputs and submission_verdicts return; tests compare the
# operators with it.
_WS_SQL = whitespace_sql()

_GRADED_PAIRS_SQL = f"""
WITH t AS (
  SELECT id AS test_id, challenge_id, expected_output,
         CAST(row_number() OVER (PARTITION BY challenge_id ORDER BY id) - 1 AS INTEGER) AS test_index
  FROM challenge_tests),
chosen AS (
  SELECT solution_id, test_id, output, exit_code FROM (
    SELECT *, row_number() OVER (PARTITION BY solution_id, test_id
                                 ORDER BY recorded_at DESC, exit_code DESC, output DESC) AS rn
    FROM runs) WHERE rn = 1),
g AS (
  SELECT s.id AS solution_id, s.language, t.test_id, t.test_index,
         c.exit_code,
         CASE WHEN c.exit_code IS NULL THEN NULL
              ELSE trim(c.output, {_WS_SQL}) = trim(t.expected_output, {_WS_SQL}) END AS pass,
         COALESCE(c.exit_code <> 0, false) AS err
  FROM solutions s JOIN t ON s.challenge_id = t.challenge_id
  LEFT JOIN chosen c ON c.solution_id = s.id AND c.test_id = t.test_id),
fe AS (SELECT solution_id, min(CASE WHEN err THEN test_index END) AS first_err FROM g GROUP BY solution_id),
kept AS (
  SELECT g.* FROM g JOIN fe USING (solution_id)
  WHERE fe.first_err IS NULL OR g.test_index < fe.first_err),
gradable AS (
  SELECT id AS solution_id FROM solutions
  WHERE language IN ('go', 'c', 'cpp', 'rust')
    AND id NOT IN (SELECT solution_id FROM builds))
"""

GRADE_OUTPUTS_SQL = _GRADED_PAIRS_SQL + """
SELECT k.solution_id, k.test_id, k.test_index, 'Test #' || k.test_index AS name, k.pass
FROM kept k JOIN gradable USING (solution_id)
"""

SUBMISSION_VERDICTS_SQL = _GRADED_PAIRS_SQL + """,
results AS (SELECT k.* FROM kept k JOIN gradable USING (solution_id)),
bf AS (
  SELECT solution_id, bool_or(starts_with(error, 'Error compiling')) AS compile_error
  FROM builds GROUP BY solution_id),
nt AS (SELECT challenge_id, count(*) AS n FROM challenge_tests GROUP BY challenge_id),
rs AS (
  SELECT solution_id, count_if(pass) AS n_passed, bool_or(pass = false) AS any_fail,
         bool_or(pass IS NULL) AS any_missing
  FROM results GROUP BY solution_id)
SELECT s.id AS solution_id,
       CAST(COALESCE(nt.n, 0) AS BIGINT) AS n_tests,
       CAST(COALESCE(rs.n_passed, 0) AS BIGINT) AS n_passed,
       CASE
         WHEN s.language NOT IN ('go', 'c', 'cpp', 'rust') OR COALESCE(bf.compile_error, false) THEN 'runtime_error'
         WHEN bf.solution_id IS NOT NULL THEN 'pending'
         WHEN fe.first_err IS NOT NULL THEN 'runtime_error'
         WHEN COALESCE(rs.any_fail, false) THEN 'wrong_answer'
         WHEN COALESCE(nt.n, 0) = 0 OR COALESCE(rs.any_missing, false) THEN 'pending'
         ELSE 'accepted'
       END AS status
FROM solutions s
LEFT JOIN nt ON nt.challenge_id = s.challenge_id
LEFT JOIN bf ON bf.solution_id = s.id
LEFT JOIN fe ON fe.solution_id = s.id
LEFT JOIN rs ON rs.solution_id = s.id
"""

STOP_AT_FIRST_ERROR_SQL = _GRADED_PAIRS_SQL + """
SELECT k.solution_id, k.test_id, k.test_index, fe.first_err IS NOT NULL AS errored
FROM kept k JOIN fe USING (solution_id)
"""

NUMBER_TESTS_SQL = """
SELECT id AS test_id, challenge_id,
       CAST(row_number() OVER (PARTITION BY challenge_id ORDER BY id) - 1 AS INTEGER) AS test_index,
       'Test #' || (row_number() OVER (PARTITION BY challenge_id ORDER BY id) - 1) AS name
FROM challenge_tests
"""

CLEAN_RUNS_SQL = """
SELECT solution_id, test_id, output, exit_code, recorded_at, n_rows, n_distinct FROM (
  SELECT *,
         row_number() OVER (PARTITION BY solution_id, test_id
                            ORDER BY recorded_at DESC, exit_code DESC, output DESC) AS rn,
         count(*) OVER (PARTITION BY solution_id, test_id) AS n_rows
  FROM runs) r
JOIN (SELECT solution_id, test_id, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM runs) GROUP BY solution_id, test_id) d USING (solution_id, test_id)
WHERE rn = 1
"""

OUTPUTS_MATCH_SQL = f"""
SELECT r.solution_id, r.test_id, r.recorded_at,
       trim(r.output, {_WS_SQL}) = trim(t.expected_output, {_WS_SQL}) AS match
FROM runs r JOIN challenge_tests t ON t.id = r.test_id
"""

CLASSIFY_BUILD_ERRORS_SQL = """
SELECT solution_id,
       CASE WHEN starts_with(error, 'Error compiling') THEN 'compile' ELSE 'system' END AS kind,
       CASE WHEN starts_with(error, 'Error compiling') THEN
         CASE WHEN strpos(error, chr(10)) > 0 THEN substring(error, strpos(error, chr(10)) + 1) ELSE '' END
       END AS message
FROM builds
"""

LABEL_RESULTS_SQL = _GRADED_PAIRS_SQL + """
SELECT k.solution_id, k.test_id, 'Test #' || k.test_index AS name,
       CASE WHEN k.pass THEN 'Pass' ELSE 'Fail' END AS label
FROM kept k JOIN gradable USING (solution_id)
"""

EXPAND_SUBMISSION_TESTS_SQL = """
SELECT s.id AS solution_id, t.id AS test_id,
       CAST(row_number() OVER (PARTITION BY s.id ORDER BY t.id) - 1 AS INTEGER) AS test_index,
       s.language, s.code, t.input_data
FROM solutions s JOIN challenge_tests t ON s.challenge_id = t.challenge_id
"""

DERIVE_COMPLETIONS_SQL = """
SELECT user_id, challenge_id, min(created_at) AS completed_at, arg_min(id, (created_at, id)) AS best_solution_id
FROM solutions WHERE status = 'accepted' GROUP BY user_id, challenge_id
"""

_VERDICTS_CTE = "WITH v AS (" + SUBMISSION_VERDICTS_SQL + ")"

MERGE_COMPLETIONS_SQL = _VERDICTS_CTE + """,
d AS (
  SELECT user_id, challenge_id, min(created_at) AS d_at, arg_min(id, (created_at, id)) AS d_best
  FROM solutions s JOIN v ON v.solution_id = s.id AND v.status = 'accepted'
  GROUP BY user_id, challenge_id)
SELECT COALESCE(s.user_id, d.user_id) AS user_id, COALESCE(s.challenge_id, d.challenge_id) AS challenge_id,
       CASE WHEN s.completed_at IS NULL THEN d.d_at WHEN d.d_at IS NULL THEN s.completed_at
            ELSE least(s.completed_at, d.d_at) END AS completed_at,
       CASE WHEN s.completed_at IS NULL THEN d.d_best
            WHEN d.d_at IS NOT NULL AND (d.d_at < s.completed_at OR s.best_solution_id IS NULL) THEN d.d_best
            ELSE s.best_solution_id END AS best_solution_id
FROM user_completed_challenges s FULL OUTER JOIN d ON s.user_id = d.user_id AND s.challenge_id = d.challenge_id
"""

CHALLENGE_ACCEPTANCE_SQL = _VERDICTS_CTE + """
SELECT c.id AS challenge_id,
       CAST(count(s.id) AS BIGINT) AS submissions,
       CAST(count(CASE WHEN v.status = 'accepted' THEN 1 END) AS BIGINT) AS accepted,
       CAST(count(DISTINCT CASE WHEN v.status = 'accepted' THEN s.user_id END) AS BIGINT) AS solvers
FROM challenges c LEFT JOIN solutions s ON s.challenge_id = c.id LEFT JOIN v ON v.solution_id = s.id
GROUP BY c.id
"""

UPDATE_SOLUTION_STATUS_SQL = _VERDICTS_CTE + """
SELECT s.id, v.status, CAST(NULL AS VARCHAR) AS runtime_info
FROM solutions s JOIN v ON v.solution_id = s.id
"""

OUTPUT_MISMATCHES_SQL = _GRADED_PAIRS_SQL + f""",
failed AS (
  SELECT k.solution_id, k.test_id,
         hex(encode(trim(c.output, {_WS_SQL}))) AS gh, hex(encode(trim(t.expected_output, {_WS_SQL}))) AS eh
  FROM kept k JOIN gradable USING (solution_id)
  JOIN chosen c ON c.solution_id = k.solution_id AND c.test_id = k.test_id
  JOIN challenge_tests t ON t.id = k.test_id
  WHERE k.pass = false),
offs AS (
  SELECT solution_id, test_id, i AS "offset",
         substring(gh, 2 * i + 1, 2) AS g, substring(eh, 2 * i + 1, 2) AS e
  FROM failed, range(0, CAST(least(length(gh), length(eh)) / 2 AS BIGINT)) AS r(i)
  WHERE substring(gh, 2 * i + 1, 2) <> substring(eh, 2 * i + 1, 2)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY solution_id, test_id ORDER BY "offset") AS k FROM offs)
SELECT solution_id, test_id, CAST("offset" AS INTEGER) AS "offset",
       CAST(('0x' || g)::BIGINT AS INTEGER) AS got, CAST(('0x' || e)::BIGINT AS INTEGER) AS expected
FROM ranked WHERE k <= 5
"""

STREAM_GRADE_OUTPUTS_SQL = f"""
WITH t AS (
  SELECT id AS test_id, expected_output,
         CAST(row_number() OVER (PARTITION BY challenge_id ORDER BY id) - 1 AS INTEGER) AS test_index
  FROM challenge_tests)
SELECT r.solution_id, r.test_id, r.recorded_at, t.test_index, 'Test #' || t.test_index AS name,
       r.exit_code <> 0 AS error,
       trim(r.output, {_WS_SQL}) = trim(t.expected_output, {_WS_SQL}) AS pass
FROM runs r JOIN t ON t.test_id = r.test_id
"""

GRADE_AND_RECORD_SQL = "WITH v AS (" + SUBMISSION_VERDICTS_SQL + "),\nee AS (" + _GRADED_PAIRS_SQL + """
  SELECT solution_id, min(test_index) AS idx, arg_min(exit_code, test_index) AS code FROM g WHERE err
  GROUP BY solution_id),
cm AS (
  SELECT solution_id,
         min(CASE WHEN strpos(error, chr(10)) > 0 THEN substring(error, strpos(error, chr(10)) + 1) ELSE '' END) AS msg
  FROM builds WHERE starts_with(error, 'Error compiling') GROUP BY solution_id)
SELECT s.id, s.user_id, s.challenge_id, s.code, s.language, v.status,
       CASE WHEN s.language NOT IN ('go', 'c', 'cpp', 'rust') THEN 'unsupported language: ' || s.language
            WHEN cm.solution_id IS NOT NULL THEN cm.msg
            WHEN s.id IN (SELECT solution_id FROM builds) THEN NULL
            WHEN ee.solution_id IS NOT NULL THEN 'Error running test #' || ee.idx || ': exit status ' || ee.code
       END AS runtime_info,
       s.created_at
FROM solutions s JOIN v ON v.solution_id = s.id
LEFT JOIN cm ON cm.solution_id = s.id
LEFT JOIN ee ON ee.solution_id = s.id
"""
