"""Row-level and column-level access control jobs.

These jobs filter the data returned to a reader. Direct access to the underlying files must be
restricted through the storage system's permissions.
"""

from tallyhouse.plans.access.accounts import (
    customer_column_view,
    password_hash_audit,
    staff_column_view,
)
from tallyhouse.plans.access.logins import (
    client_role_proposals,
    customer_row_visibility,
    principal_owner_resolution,
    row_visibility_check,
)

JOBS = (
    client_role_proposals,
    principal_owner_resolution,
    customer_row_visibility,
    row_visibility_check,
    staff_column_view,
    customer_column_view,
    password_hash_audit,
)
