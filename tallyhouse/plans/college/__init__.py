"""Queries on elective seat allocation, subject changes and student friendships."""

from tallyhouse.plans.college.electives import (
    allocate_seats,
    apply_subject_changes,
    enrolment_tables_load,
    exam_attendance_grid,
    seat_cutoff_report,
    subject_enrolment,
)
from tallyhouse.plans.college.friends import (
    better_paid_friends,
    friend_degrees,
    mutual_friend_pairs,
)

__all__ = [
    "allocate_seats",
    "apply_subject_changes",
    "better_paid_friends",
    "enrolment_tables_load",
    "exam_attendance_grid",
    "friend_degrees",
    "mutual_friend_pairs",
    "seat_cutoff_report",
    "subject_enrolment",
]
