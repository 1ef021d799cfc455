"""Staff and payroll upkeep: employee lookups by document, accounts and
locks, payroll, restocking assignments, the employee of the year and the
yearly bonus."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import in_year, title_profile, title_role, upper_key
from shopfloor.functions.lineage import checkpointed

EMPLOYEE_COLUMNS = ["id", "dni", "name", "surname1", "surname2", "address", "postcode",
                    "phone", "email", "job_title_id", "hired_at", "username"]


def resolve_employees(reqs: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``employee_id`` and ``match`` to requests that name an employee by
    document, ignoring letter case.

    ``match`` is 'ok' for exactly one employee, 'unknown' for none and
    'ambiguous' for several (two documents may differ only in case); only an
    'ok' request carries an id, so the join can never multiply requests.
    """
    keys = (employees.groupBy(upper_key("dni").alias("_dni_key"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id")))
    out = reqs.withColumn("_dni_key", upper_key("dni")).join(keys, "_dni_key", "left")
    match = (F.when(F.col("_n").isNull(), F.lit("unknown"))
             .when(F.col("_n") > 1, F.lit("ambiguous")).otherwise(F.lit("ok")))
    return (out.withColumn("match", match)
            .withColumn("employee_id", F.when(F.col("_n") == 1, F.col("_id")))
            .drop("_dni_key", "_n", "_id"))


def employee_of_year(receipts: DataFrame, year: int) -> DataFrame:
    """The employee who issued most receipts in ``year``, ties to the lowest
    id: ``employee_id, receipts``; no row for a year without receipts.

    The year test is a range on ``ordered_at`` so it reaches the scan; the
    count uses a partial aggregate and the top row a bounded ``limit(1)``.
    """
    return (receipts.filter(in_year("ordered_at", year))
            .groupBy("employee_id").agg(F.count(F.lit(1)).alias("receipts"))
            .orderBy(F.col("receipts").desc(), F.col("employee_id").asc())
            .limit(1))


class Bonus(NamedTuple):
    changes: DataFrame    # employee_id, issued_at, gross_before, gross_after
    payslips: DataFrame   # the payslip table with the raised gross pay


def apply_winner_bonus(payslips: DataFrame, winner: DataFrame, year: int,
                       factor: str = "1.1", as_written: bool = False) -> Bonus:
    """Raise the gross pay on the winner's payslips of ``year`` by ``factor``,
    rounded half up to cents; net pay is unchanged and a rerun compounds.

    As written, the original update matched on the date alone: every payslip
    issued on the same day as one of the winner's gets the winner's raised
    gross pay.
    """
    factor_col = F.lit(factor).cast("decimal(6,3)")
    winner_slips = (payslips.filter(in_year("issued_at", year))
                    .join(F.broadcast(winner.select("employee_id")), "employee_id", "left_semi")
                    .select("employee_id", "issued_at", "gross_pay"))
    if as_written:
        raised_on = winner_slips.select(
            "issued_at", (F.col("gross_pay") * factor_col).cast("decimal(12,2)").alias("_new"))
        changes = (payslips.join(raised_on, "issued_at")
                   .select("employee_id", "issued_at", F.col("gross_pay").alias("gross_before"),
                           F.col("_new").alias("gross_after")))
    else:
        changes = winner_slips.select(
            "employee_id", "issued_at", F.col("gross_pay").alias("gross_before"),
            (F.col("gross_pay") * factor_col).cast("decimal(12,2)").alias("gross_after"))
    new = (payslips.join(changes.select("employee_id", "issued_at", "gross_after"),
                         ["employee_id", "issued_at"], "left")
           .withColumn("gross_pay", F.coalesce(F.col("gross_after"), F.col("gross_pay")))
           .select(*payslips.columns))
    return Bonus(changes, new)


def accounts(employees: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Accounts of employees holding a username, with the role and profile of
    their job title (NULL for titles without an account role)."""
    titles = job_titles.select(
        F.col("id").alias("job_title_id"), F.upper("name").alias("_title"))
    return (employees.filter(F.col("username").isNotNull())
            .select(F.col("id").alias("employee_id"), "username", "job_title_id")
            .join(titles, "job_title_id", "left")
            .select("employee_id", "username",
                    title_role(F.col("_title")).alias("role"),
                    title_profile(F.col("_title")).alias("profile")))


def set_all_locks(employees: DataFrame, job_titles: DataFrame, locked: bool = True,
                  as_written: bool = False) -> DataFrame:
    """Lock (or unlock) every account at once, except directors', which stay
    unlocked: ``employee_id, locked``.

    As written, the exemption names the title 'DIRECTIVO', which no title
    has, and employees of unknown titles drop out of its inner join.
    """
    exempt_title = "DIRECTIVO" if as_written else "DIRECTOR"
    titles = job_titles.select(
        F.col("id").alias("job_title_id"), F.upper("name").alias("_title"))
    accts = employees.filter(F.col("username").isNotNull()).select(
        F.col("id").alias("employee_id"), "job_title_id")
    joined = accts.join(titles, "job_title_id", "inner" if as_written else "left")
    exempt = F.coalesce(F.col("_title") == exempt_title, F.lit(False))
    return joined.select("employee_id",
                         F.when(exempt, F.lit(False)).otherwise(F.lit(locked)).alias("locked"))


def set_account_lock(employees: DataFrame, reqs: DataFrame) -> DataFrame:
    """Lock and unlock accounts from requests: per employee the request latest
    by ``(requested_at, request_id)`` decides; accounts start unlocked.
    ``reqs`` are distinct 'lock_account' and 'unlock_account' calls."""
    resolved = resolve_employees(reqs, employees).filter(F.col("match") == "ok")
    last = (resolved.groupBy("employee_id")
            .agg(F.max_by(F.col("action") == "lock_account",
                          F.struct("requested_at", "request_id")).alias("_locked")))
    return (employees.filter(F.col("username").isNotNull())
            .select(F.col("id").alias("employee_id"), "username")
            .join(last, "employee_id", "left")
            .select("employee_id", "username",
                    F.coalesce(F.col("_locked"), F.lit(False)).alias("locked")))


def visible_rows(df: DataFrame, user: str, is_admin: bool,
                 user_col: str = "username") -> DataFrame:
    """Row-level read filter: an administrator sees every row, anyone else
    the rows whose user name equals theirs ignoring case. The user is bound
    as a literal value, never spliced into SQL text."""
    if is_admin:
        return df
    return df.filter(F.upper(F.col(user_col)) == F.upper(F.lit(user)))


def payslips_with_owner(payslips: DataFrame, employees: DataFrame) -> DataFrame:
    """Payslips with the user name of their employee (not the payslip's own
    column, which is mostly empty)."""
    owners = employees.select(F.col("id").alias("employee_id"), F.col("username").alias("_owner"))
    return (payslips.join(owners, "employee_id", "left")
            .select("employee_id", "issued_at", "net_pay", "gross_pay",
                    F.col("_owner").alias("username")))


def visible_payslips(payslips: DataFrame, employees: DataFrame, user: str,
                     is_admin: bool) -> DataFrame:
    return visible_rows(payslips_with_owner(payslips, employees), user, is_admin)


# Field-update actions and the employee columns they write.
PATCH_FIELDS = {
    "set_name": ["name"],
    "set_surname1": ["surname1"],
    "set_surname2": ["surname2"],
    "set_email": ["email"],
    "set_phone": ["phone"],
    "set_address": ["address", "postcode"],
}


class Patch(NamedTuple):
    employees: DataFrame  # every employee after all requests
    refused: DataFrame    # request_id, action, dni, reason


def patch_employees(employees: DataFrame, reqs: DataFrame) -> Patch:
    """Apply field updates named by document, ignoring case; per employee and
    column the request latest by ``(requested_at, request_id)`` wins, and a
    NULL value writes NULL (unlike no request). An email breaking the email
    rule is refused.

    Each update only depends on the last applied request for its column, so
    the whole batch is one aggregate of ``max_by`` per employee and column,
    then one join back: no ordering pass over the requests.
    """
    from shopfloor.functions.columns import email_ok

    resolved = resolve_employees(reqs.filter(F.col("action").isin(list(PATCH_FIELDS))),
                                 employees)
    bad_email = (F.col("action") == "set_email") & ~email_ok(F.col("text_value"))
    reason = (F.when(F.col("match") != "ok", F.col("match"))
              .when(bad_email, F.lit("invalid_email")))
    tagged = resolved.withColumn("reason", reason)
    applied = tagged.filter(F.col("reason").isNull())
    order = F.struct("requested_at", "request_id")
    aggs = []
    for action, cols in PATCH_FIELDS.items():
        is_action = F.col("action") == action
        value = (F.struct(F.col("text_value").alias("v"), F.col("postcode").alias("pc"))
                 if action == "set_address" else F.struct(F.col("text_value").alias("v")))
        aggs.append(F.max_by(F.when(is_action, value), F.when(is_action, order))
                    .alias(f"_{action}"))
    latest = applied.groupBy("employee_id").agg(*aggs)
    out = employees.join(latest.withColumnRenamed("employee_id", "id"), "id", "left")
    for action, cols in PATCH_FIELDS.items():
        hit = F.col(f"_{action}").isNotNull()
        out = out.withColumn(cols[0], F.when(hit, F.col(f"_{action}.v")).otherwise(F.col(cols[0])))
        if action == "set_address":
            out = out.withColumn("postcode",
                                 F.when(hit, F.col(f"_{action}.pc")).otherwise(F.col("postcode")))
    refused = tagged.filter(F.col("reason").isNotNull()).select(
        "request_id", "action", "dni", "reason")
    return Patch(out.select(*employees.columns), refused)


class Payroll(NamedTuple):
    statuses: DataFrame   # request_id, employee_id, status, issued_at, gross_pay, net_pay
    added: DataFrame      # the paid rows, to append to the payslips


def pay_payroll(payslips: DataFrame, employees: DataFrame, reqs: DataFrame) -> Payroll:
    """Record payslips from payroll requests, dated at the request time.

    Status per request: 'unknown_employee', 'ambiguous', 'net_above_gross',
    'duplicate' when the employee already has a payslip at that time or an
    earlier request (by ``requested_at, request_id``) for it was paid, else
    'paid'. Only requests of the same employee and time compete, so the
    ordering window runs over tiny groups.
    """
    from pyspark.sql import Window

    resolved = resolve_employees(reqs, employees)
    existing = payslips.select("employee_id", F.col("issued_at").alias("requested_at"),
                               F.lit(True).alias("_exists")).dropDuplicates(
        ["employee_id", "requested_at"])
    base = (F.when(F.col("match") == "unknown", F.lit("unknown_employee"))
            .when(F.col("match") == "ambiguous", F.lit("ambiguous"))
            .when(F.col("net_amount") > F.col("amount"), F.lit("net_above_gross")))
    staged = resolved.withColumn("_base", base).join(existing, ["employee_id", "requested_at"],
                                                     "left")
    w = Window.partitionBy("employee_id", "requested_at", F.col("_base").isNull()) \
        .orderBy("request_id")
    status = (F.when(F.col("_base").isNotNull(), F.col("_base"))
              .when(F.col("_exists") | (F.row_number().over(w) > 1), F.lit("duplicate"))
              .otherwise(F.lit("paid")))
    statuses = staged.select(
        "request_id", "employee_id", status.alias("status"),
        F.col("requested_at").alias("issued_at"), F.col("amount").alias("gross_pay"),
        F.col("net_amount").alias("net_pay"))
    owners = employees.select(F.col("id").alias("employee_id"), "username")
    paid = (statuses.filter(F.col("status") == "paid")
            .join(owners, "employee_id", "left")
            .select("issued_at", "net_pay", "employee_id", "gross_pay", "username"))
    return Payroll(statuses, paid.select(*payslips.columns))


class Assignments(NamedTuple):
    pairs: DataFrame      # employee_id, aisle_id
    unmatched: DataFrame  # request_id, dni, reason


def restock_assignments(employees: DataFrame, aisles: DataFrame, reqs: DataFrame,
                        current: DataFrame | None = None) -> Assignments:
    """Maintain who restocks which aisle from add and remove requests.

    A pair's final state depends only on its own latest effective request
    (an add for an unknown aisle does nothing), so one ``max_by`` per pair
    decides it; starting pairs are kept unless a later remove drops them.
    """
    resolved = resolve_employees(reqs, employees)
    known_aisles = aisles.select(F.col("id").alias("aisle_id"), F.lit(True).alias("_aisle"))
    tagged = resolved.join(known_aisles, "aisle_id", "left")
    effective = tagged.filter(
        (F.col("match") == "ok")
        & ((F.col("action") == "stop_restock_aisle") | F.col("_aisle").isNotNull()))
    last = (effective.groupBy("employee_id", "aisle_id")
            .agg(F.max_by(F.col("action"), F.struct("requested_at", "request_id")).alias("_last")))
    if current is None:
        start = last.limit(0).select("employee_id", "aisle_id")
    else:
        start = current.select("employee_id", "aisle_id")
    merged = (start.withColumn("_had", F.lit(True))
              .join(last, ["employee_id", "aisle_id"], "full_outer"))
    keep = F.coalesce(F.col("_last") == "restock_aisle", F.col("_had"))
    pairs = merged.filter(keep).select("employee_id", "aisle_id")
    unmatched = tagged.filter(
        (F.col("match") != "ok")
        | ((F.col("action") == "restock_aisle") & F.col("_aisle").isNull())).select(
        "request_id", "dni",
        F.when(F.col("match") != "ok", F.col("match")).otherwise(F.lit("unknown_aisle"))
        .alias("reason"))
    return Assignments(pairs, unmatched)


class AccountAssignment(NamedTuple):
    statuses: DataFrame   # request_id, employee_id, username, status
    employees: DataFrame  # employees with the usernames stored
    accounts: DataFrame   # employee_id, username, role, profile


def _name_segments(employees: DataFrame, accepted: DataFrame) -> DataFrame:
    """Who holds which username from when to when: ``employee_id, username,
    start, end`` with ``start``/``end`` request positions (NULL = open).

    An employee's initial username holds until their first accepted request;
    each accepted request's name holds until their next one.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("employee_id").orderBy("pos")
    timeline = accepted.select("employee_id", "username", "pos").withColumn(
        "end", F.lead("pos").over(w))
    first = accepted.groupBy("employee_id").agg(F.min("pos").alias("end"))
    initial = (employees.filter(F.col("username").isNotNull())
               .select(F.col("id").alias("employee_id"), "username")
               .join(first, "employee_id", "left")
               .select("employee_id", "username",
                       F.lit(None).cast(accepted.schema["pos"].dataType).alias("start"), "end"))
    return initial.unionByName(
        timeline.select("employee_id", "username", F.col("pos").alias("start"), "end"),
        allowMissingColumns=False)


def assign_accounts(employees: DataFrame, job_titles: DataFrame, reqs: DataFrame,
                    materialize=None) -> AccountAssignment:
    """Store requested usernames in request order, refusing a name held by
    another employee at that moment; accounts get role and profile from the
    job title.

    Whether a request is accepted depends on earlier acceptances (a name is
    freed when its holder takes another one). The decision is found as a
    fixed point: assume every matched request is accepted, derive who holds
    each name over time, refuse the requests that collide with another
    holder, and repeat until nothing changes. A decision only depends on
    earlier ones, so each round settles at least the earliest wrong one;
    collisions are rare, so two or three rounds suffice. Each round is an
    equi-join on the username with a range condition on time, so no task
    holds more than one username's requests. ``materialize`` (a function
    DataFrame -> DataFrame) cuts the lineage between rounds.
    """
    resolved = resolve_employees(reqs, employees)
    pos = F.struct("requested_at", "request_id")
    matched = (resolved.filter(F.col("match") == "ok")
               .select("request_id", "employee_id", F.col("text_value").alias("username"),
                       pos.alias("pos")))
    accepted = matched
    while True:
        seg = _name_segments(employees, accepted).select(
            F.col("employee_id").alias("_holder"), F.col("username").alias("_u"),
            F.col("start").alias("_s"), F.col("end").alias("_e"))
        cond = ((F.col("username") == F.col("_u")) & (F.col("employee_id") != F.col("_holder"))
                & (F.col("_s").isNull() | (F.col("_s") < F.col("pos")))
                & (F.col("_e").isNull() | (F.col("pos") < F.col("_e"))))
        clash = matched.join(seg, cond, "left_semi").select("request_id")
        nxt = (materialize or checkpointed)(matched.join(clash, "request_id", "left_anti"))
        changed = (nxt.select("request_id").exceptAll(accepted.select("request_id"))
                   .unionByName(accepted.select("request_id")
                                .exceptAll(nxt.select("request_id"))))
        accepted = nxt
        if changed.isEmpty():
            break
    ok = accepted.select("request_id", F.lit("assigned").alias("_st"))
    statuses = (resolved.select("request_id", "employee_id", F.col("text_value").alias("username"),
                                "match")
                .join(ok, "request_id", "left")
                .select("request_id", "employee_id", "username",
                        F.when(F.col("match") != "ok", F.col("match"))
                        .otherwise(F.coalesce(F.col("_st"), F.lit("name_taken"))).alias("status")))
    last = accepted.groupBy("employee_id").agg(F.max_by("username", "pos").alias("_new"),
                                               F.max(F.lit(True)).alias("_hit"))
    new_emp = (employees.join(last.withColumnRenamed("employee_id", "id"), "id", "left")
               .withColumn("username", F.when(F.col("_hit"), F.col("_new"))
                           .otherwise(F.col("username")))
               .select(*employees.columns))
    return AccountAssignment(statuses, new_emp, accounts(new_emp, job_titles))


class Creation(NamedTuple):
    statuses: DataFrame   # dni, status, id, role
    employees: DataFrame  # employees with the created rows appended
    accounts: DataFrame   # accounts of the created employees holding a username
    refused: DataFrame    # refused batch rows with reason


# Employee columns that must be filled for a row to be created.
EMPLOYEE_REQUIRED = ["dni", "name", "surname1", "address", "postcode", "phone", "email",
                     "job_title_id", "hired_at"]


def create_employees(employees: DataFrame, job_titles: DataFrame, batch: DataFrame,
                     order: str = "seq") -> Creation:
    """Insert new employees without ids: refuse rows missing a mandatory
    value or whose document equals (ignoring case) an existing one or an
    earlier batch row's (by ``order``); accepted rows, sorted by document,
    get consecutive ids after the largest id in use, and accounts by title.
    """
    from pyspark.sql import Window

    from shopfloor.sources.ingest import assign_surrogate_keys, missing

    incomplete = F.lit(False)
    for c in EMPLOYEE_REQUIRED:
        incomplete = incomplete | missing(batch, c)
    existing = employees.select(upper_key("dni").alias("_k")).distinct() \
        .withColumn("_exists", F.lit(True))
    w = Window.partitionBy(upper_key("dni")).orderBy(order)
    tagged = (batch.withColumn("_k", upper_key("dni"))
              .withColumn("_rank", F.row_number().over(w))
              .join(existing, "_k", "left"))
    reason = (F.when(incomplete, F.lit("incomplete"))
              .when(F.col("_exists"), F.lit("dni_exists"))
              .when(F.col("_rank") > 1, F.lit("dni_repeated")))
    tagged = tagged.withColumn("reason", reason)
    cols = [c for c in EMPLOYEE_COLUMNS if c != "id"]
    ok = tagged.filter(F.col("reason").isNull()).select(*cols)
    created = assign_surrogate_keys(employees, ok, "id", [F.col("dni")]).select(*EMPLOYEE_COLUMNS)
    accts = accounts(created, job_titles)
    titles = job_titles.select(
        F.col("id").alias("job_title_id"), F.upper("name").alias("_title"))
    roles = created.join(titles, "job_title_id", "left").select(
        "dni", "id", title_role(F.col("_title")).alias("role"))
    statuses = (tagged.select("dni", order, "reason")
                .join(roles, "dni", "left")
                .select("dni", F.when(F.col("reason").isNull(), F.lit("created"))
                        .otherwise(F.lit("refused")).alias("status"),
                        F.when(F.col("reason").isNull(), F.col("id")).alias("id"),
                        F.when(F.col("reason").isNull(), F.col("role")).alias("role")))
    refused = tagged.filter(F.col("reason").isNotNull()).select(*batch.columns, "reason")
    return Creation(statuses, employees.unionByName(created), accts, refused)


class Deletion(NamedTuple):
    statuses: DataFrame   # employee_id, status
    employees: DataFrame  # employees without the deleted ones
    accounts: DataFrame   # accounts without those of deleted employees


def delete_employees(employees: DataFrame, accts: DataFrame, children: list[DataFrame],
                     requested: DataFrame) -> Deletion:
    """Delete requested employees (``requested`` has ``employee_id``) unless a
    child row (payslip, receipt, ...) refers to them: those are 'blocked' and
    keep their account; unknown ids are 'not_found'.

    Child tables are reduced to their distinct referencing ids before the
    semi join, so their size never reaches the employee side.
    """
    asked = requested.select("employee_id").distinct()
    refs = None
    for child in children:
        ids = child.select("employee_id").join(asked, "employee_id", "left_semi").distinct()
        refs = ids if refs is None else refs.unionByName(ids)
    refs = refs.distinct().withColumn("_ref", F.lit(True))
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    statuses = (asked.join(known, "employee_id", "left").join(refs, "employee_id", "left")
                .select("employee_id",
                        F.when(F.col("_known").isNull(), F.lit("not_found"))
                        .when(F.col("_ref"), F.lit("blocked"))
                        .otherwise(F.lit("deleted")).alias("status")))
    gone = statuses.filter(F.col("status") == "deleted").select("employee_id")
    return Deletion(statuses,
                    employees.join(gone.withColumnRenamed("employee_id", "id"), "id", "left_anti"),
                    accts.join(gone, "employee_id", "left_anti"))


def replace_employees(employees: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert full rows by id: a matched id takes every new value but the
    identity document, which stays as it was; other rows are inserted.
    One full outer join on the id (rows with one id per side)."""
    cols = [c for c in EMPLOYEE_COLUMNS if c != "id"]
    old = employees.select("id", F.struct(*cols).alias("_o"))
    new = rows.select("id", F.struct(*cols).alias("_n"))
    merged = old.join(new, "id", "full_outer")
    out = [F.col("id")]
    for c in cols:
        if c == "dni":
            out.append(F.when(F.col("_o").isNotNull(), F.col("_o.dni"))
                       .otherwise(F.col("_n.dni")).alias("dni"))
        else:
            out.append(F.when(F.col("_n").isNotNull(), F.col(f"_n.{c}"))
                       .otherwise(F.col(f"_o.{c}")).alias(c))
    return merged.select(*out).select(*EMPLOYEE_COLUMNS)
