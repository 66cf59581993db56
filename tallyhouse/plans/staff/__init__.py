"""Employee queries covering reporting lines, teams, pay and costs."""

from tallyhouse.plans.staff.costs import (
    cost_revenue_ratio,
    cost_split,
    weighted_average_cost,
)
from tallyhouse.plans.staff.pay import (
    headcount_share,
    income_bands,
    low_or_no_bonus,
    salary_statistics,
    top_earners,
    top_salaries_per_department,
)
from tallyhouse.plans.staff.reporting_lines import (
    direct_report_counts,
    employee_supervisors,
    manager_report_stats,
    org_subtree_rollup,
    orphaned_employees,
    tree_node_types,
)
from tallyhouse.plans.staff.teams import (
    org_level_counts,
    primary_department,
    project_experience,
    project_islands,
)

__all__ = [
    "cost_revenue_ratio",
    "cost_split",
    "direct_report_counts",
    "employee_supervisors",
    "headcount_share",
    "income_bands",
    "low_or_no_bonus",
    "manager_report_stats",
    "org_level_counts",
    "org_subtree_rollup",
    "orphaned_employees",
    "primary_department",
    "project_experience",
    "project_islands",
    "salary_statistics",
    "top_earners",
    "top_salaries_per_department",
    "tree_node_types",
    "weighted_average_cost",
]
