"""Tests for seat allocation and the enrolment tables."""

import random
from unittest.mock import patch

import pytest

from tallyhouse import read_table
from tallyhouse.jobs import college
from tallyhouse.operators import allocation
from tallyhouse.plans.college import allocate_seats, seat_cutoff_report
from tests.models import reference_allocation, get_valid_gpa
from tests.support import assert_rows, load, reopen_warehouse, stopped_at_commit


def make_student(student_id, gpa, *subject_ids):
    preferences = [
        {"subject_id": s, "preference": rank} for rank, s in enumerate(subject_ids, 1)
    ]
    return {"student_id": student_id, "gpa": gpa, "preferences": preferences}


def make_subject(subject_id, seats):
    return {"subject_id": subject_id, "max_seats": 99, "remaining_seats": seats}


def read_inputs(spark, input_dir):
    return read_table(spark, input_dir, "students"), read_table(
        spark, input_dir, "subjects"
    )


@pytest.fixture
def three_students(tables):
    return tables(
        students=[
            make_student("a", 9.0, "X"),
            make_student("b", 8.0, "X", "Y"),
            make_student("c", 7.0, "Y"),
        ],
        subjects=[make_subject("X", 1), make_subject("Y", 1), make_subject("Z", None)],
    )


def test_allocation_matches_sequential_reference(spark, data_dir):
    expected = reference_allocation(
        load(data_dir, "students"), load(data_dir, "subjects")
    )
    assert_rows(allocate_seats(spark, data_dir), expected)


def test_cutoff_report_aggregates_allocation(spark, data_dir):
    students = load(data_dir, "students")
    subjects = load(data_dir, "subjects")
    gpas = {student["student_id"]: get_valid_gpa(student) for student in students}
    allotments = reference_allocation(students, subjects)
    expected = []
    for subject in subjects:
        admitted = [row for row in allotments if row[1] == subject["subject_id"]]
        seats = subject["remaining_seats"]
        expected.append(
            (
                subject["subject_id"],
                len(admitted),
                sum(preference == 1 for _, _, preference in admitted),
                None if seats is None else seats - len(admitted),
                min(
                    (gpas[s] for s, _, _ in admitted if gpas[s] is not None),
                    default=None,
                ),
            )
        )
    assert_rows(seat_cutoff_report(spark, data_dir), expected)


def test_gpa_takes_priority_over_preference_rank(spark, three_students, warehouse):
    college.run_allocation(warehouse, *read_inputs(spark, three_students))
    assert_rows(warehouse.read(college.ALLOTMENTS), [("a", "X", 1), ("b", "Y", 2)])
    assert_rows(warehouse.read(college.UNALLOTTED), [("c",)])
    seats_df = warehouse.read(college.SEATS).select("subject_id", "remaining_seats")
    assert_rows(seats_df, [("X", 0), ("Y", 0), ("Z", None)])


def test_interrupted_allocation_commits_nothing(spark, three_students, warehouse):
    with stopped_at_commit():
        college.run_allocation(warehouse, *read_inputs(spark, three_students))
    assert reopen_warehouse(warehouse).table_names == []


def test_skewed_subjects_are_ranked_across_slices(spark, tables, small_slices):
    rng = random.Random(3)
    subjects = [
        make_subject("hot", 70),
        *(make_subject(f"s{n}", rng.randint(0, 30)) for n in range(8)),
    ]
    gpas = [6.0, 7.0, 8.0, None]
    students = [
        make_student(
            f"{n:03d}", rng.choice(gpas), *rng.sample(["hot", f"s{n % 8}", "s0"], 3)
        )
        for n in range(240)
    ]
    allotments_df = allocate_seats(spark, tables(students=students, subjects=subjects))
    assert_rows(allotments_df, reference_allocation(students, subjects))


def test_long_displacement_chain_converges(spark, tables):
    subjects = [make_subject(f"s{n}", 1) for n in range(20)]
    students = [make_student("top", 99.0, "s0")]
    students += [
        make_student(f"{n}", 50.0 - n, f"s{n}", f"s{n + 1}") for n in range(20)
    ]
    allotments_df = allocate_seats(spark, tables(students=students, subjects=subjects))
    assert_rows(allotments_df, reference_allocation(students, subjects))


def test_later_passes_rank_only_contested_seats(spark, tables):
    subjects = [
        make_subject("calm", 99),
        *(make_subject(f"s{n}", 1) for n in range(10)),
    ]
    students = [
        make_student("top", 99.0, "s0"),
        *(make_student(f"c{n}", n, "calm") for n in range(90)),
    ]
    students += [
        make_student(f"{n}", 50.5 - n, f"s{n}", f"s{n + 1}") for n in range(10)
    ]
    run_passes = allocation._passes_over_whole_subjects
    applicant_counts = []

    def run_passes_spy(applicants_df):
        applicant_counts.append(applicants_df.count())
        return run_passes(applicants_df)

    with patch.object(allocation, "_passes_over_whole_subjects", run_passes_spy):
        allotments_df = allocate_seats(
            spark, tables(students=students, subjects=subjects)
        )
    assert_rows(allotments_df, reference_allocation(students, subjects))
    assert applicant_counts == [101, 5]


def test_enrolment_quarantines_invalid_and_duplicate_preferences(
    spark, tables, warehouse
):
    applicant = make_student("a", 9.0, "X", "?", None)
    applicant["preferences"] += [applicant["preferences"][0]] * 2
    input_dir = tables(students=[applicant], subjects=[make_subject("X", 1)])
    college.load_enrolment(warehouse, *read_inputs(spark, input_dir))
    assert_rows(warehouse.read(college.PREFERENCES), [("a", "X", 1)])
    assert_rows(warehouse.read(college.STUDENTS), [("a", None, 9.0, None, None)])
    assert_rows(
        warehouse.read(college.REJECTED_PREFERENCES).drop("student_id"),
        [
            ("X", 1, 2, "duplicate_key"),
            ("?", 2, 1, "unknown_subject"),
            (None, 3, 1, "null_key"),
        ],
    )


@pytest.mark.parametrize("second_id", ["X", None])
def test_enrolment_fails_on_primary_key_violation(spark, tables, warehouse, second_id):
    input_dir = tables(subjects=[make_subject("X", 1), make_subject(second_id, 2)])
    with pytest.raises(ValueError, match="not a primary key"):
        college.load_enrolment(warehouse, *read_inputs(spark, input_dir))
    assert reopen_warehouse(warehouse).table_names == []
