"""DuckDB expressions shared by the reference SQL of the listing jobs.

The reference SQL restates each job's result independently of Spark, for tests.
"""

ASCII_SPACE = "' \\t\\n\\r\\f\\v'"


def lenient_int(col: str) -> str:
    t = f"trim({col}, {ASCII_SPACE})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]+)?$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def encoded_date(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN contains({col}, '00.00') THEN '0023.01.01' "
        f"WHEN contains({col}, '00') THEN replace(replace({col}, '00', '01'), '20', '10') ELSE {col} END"
    )


def parsed_date(col: str) -> str:
    e = encoded_date(col)
    return (
        f"CASE WHEN regexp_matches({e}, '^[0-9]{{4}}[.][0-9]{{2}}[.][0-9]{{2}}$') "
        f"THEN CAST(try_strptime({e}, '%Y.%m.%d') AS DATE) END"
    )


def dealer(col: str) -> str:
    words = ("업체", "매입", "최저가", "최고가")
    return "(" + " OR ".join(f"contains({col}, '{w}')" for w in words) + ")"


def typed_listings_sql(source: str = "raw_listings") -> str:
    return f"""SELECT id, title, context, {lenient_int('price')} AS price, {parsed_date('upload_date')} AS upload_date,
         location, {lenient_int('status')} AS status, img_url
  FROM {source}"""


def clean_listings_sql(typed: str = typed_listings_sql()) -> str:
    return f"""
WITH typed AS (
  {typed}
), kept AS (
  SELECT * FROM typed
  WHERE upload_date IS NOT NULL AND context IS NOT NULL AND NOT {dealer('context')}
    AND price BETWEEN 200000 AND 3000000
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title, context ORDER BY upload_date DESC NULLS LAST,
         price ASC NULLS LAST, id ASC NULLS LAST, img_url ASC NULLS LAST, location ASC NULLS LAST,
         status ASC NULLS LAST) AS rn
  FROM kept
)
SELECT id, title, context, price, upload_date, location, status, img_url FROM ranked WHERE rn = 1
"""


# Enrichment rules restated for DuckDB's RE2 engine, which has no lookaround and
# ASCII-only \s and \d: white space is WS below and digits are \p{Nd}; "A not
# followed by B" holds when A has more matches than A followed by B.
WS = r"[\s\x0B\x85\p{Z}]"
PREFIX = r"(?i)(?:iphone|아이폰)" + WS + "?"

FAMILY_SQL_RULES = {
    "iPhone14": [
        ("iPhone14", ("14", WS + "?(?:pro|plus|프로|플러스)")),
        ("iPhone14Plus", ("14" + WS + "?(?:plus|플러스)", None)),
        ("iPhone14Pro", ("14" + WS + "?(?:pro|프로)", WS + "?(?:max|맥스)")),
        ("iPhone14ProMax", ("14" + WS + "?(?:pro|프로)" + WS + "?(?:max|맥스)", None)),
    ],
    "iPhone13": [
        ("iPhone13Mini", ("13" + WS + "?(?:mini|미니)", None)),
        ("iPhone13", ("13", WS + "?(?:mini|pro|plus|미니|프로|플러스)")),
        ("iPhone13Pro", ("13" + WS + "?(?:pro|프로)", WS + "?(?:max|맥스)")),
        ("iPhone13ProMax", ("13" + WS + "?(?:pro|프로)" + WS + "?(?:max|맥스)", None)),
    ],
}


def _rule(col: str, body: str, not_followed_by: str | None) -> str:
    a = PREFIX + body
    if not_followed_by is None:
        return f"regexp_matches({col}, '{a}')"
    return (
        f"(len(regexp_extract_all({col}, '{a}')) > len(regexp_extract_all({col}, '{a}{not_followed_by}')))"
    )


def model_case(col: str, family: str) -> str:
    whens = " ".join(f"WHEN {_rule(col, b, n)} THEN '{label}'" for label, (b, n) in FAMILY_SQL_RULES[family])
    return f"CASE WHEN {col} IS NULL THEN 'None' {whens} ELSE 'None' END"


_STORAGE = r"(?:^|[^\p{Nd}])(64|128|256|512|1)(?:[^\p{Nd}]|$)"


def storage_expr(title: str, context: str) -> str:
    first = lambda c: f"nullif(regexp_extract(coalesce({c}, ''), '{_STORAGE}', 1), '')"
    size = f"coalesce({first(title)}, {first(context)})"
    return f"CASE WHEN {size} = '1' THEN '1024GB' WHEN {size} IS NOT NULL THEN {size} || 'GB' END"


def battery_expr(ctx: str) -> str:
    unit = r".*배터리.{0,7}(\p{Nd}{2,3}).{0,3}" + WS + "*(?:퍼센트|프로|%|퍼)"
    bare = r".*배터리.{0,7}(\p{Nd}{2,3})"
    cap = f"coalesce(nullif(regexp_extract({ctx}, '{unit}', 1), ''), nullif(regexp_extract({ctx}, '{bare}', 1), ''))"
    value = f"CASE WHEN {cap} = '00' THEN 100 ELSE TRY_CAST(translate({cap}, '０１２３４５６７８９', '0123456789') AS INTEGER) END"
    return f"CASE WHEN {ctx} IS NULL THEN -1 WHEN contains({ctx}, '미개봉') THEN 100 ELSE coalesce({value}, -1) END"


DEFECTS = ("기스", "깨짐", "잔상", "흠집", "파손", "찍힘")
CARE = "(?:케어|캐어|애케|애캐|애케플|애캐플).{0,15}(?:포함|까지|있|적용)"


def tag_exprs(title: str, ctx: str) -> list[str]:
    """Nullable tag expressions in feature-list order."""
    sealed = f"coalesce(contains({ctx}, '미개봉'), false)"
    tags = [storage_expr(title, ctx), f"CASE WHEN {sealed} THEN '미개봉' END"]
    tags += [f"CASE WHEN NOT {sealed} AND regexp_matches({ctx}, '{w}.{{0,10}}(?:있|존재|정도)') THEN '{w}' END" for w in DEFECTS]
    tags.append(f"CASE WHEN NOT {sealed} AND contains({ctx}, '부품용') THEN '부품용' END")
    tags.append(f"CASE WHEN regexp_matches({ctx}, '{CARE}') THEN '애플케어플러스' END")
    return tags


def feature_list(title: str, ctx: str) -> str:
    quoted = ", ".join(f"'''' || ({t}) || ''''" for t in tag_exprs(title, ctx))
    return f"'[' || concat_ws(', ', {quoted}) || ']'"


def features_array(title: str, ctx: str) -> str:
    return f"list_filter([{', '.join(tag_exprs(title, ctx))}], lambda x: x IS NOT NULL)"


def classified_sql(source_sql: str, family: str = "iPhone14") -> str:
    """Rows of ``source_sql`` with model, features (list), feature_list, battery; unclassified dropped."""
    return f"""
SELECT * FROM (
  SELECT s.*, {model_case('title', family)} AS model, {features_array('title', 'context')} AS features,
         {feature_list('title', 'context')} AS feature_list, {battery_expr('context')} AS battery,
         CASE WHEN location IS NULL OR location = '' THEN '-' ELSE location END AS filled_location
  FROM ({source_sql}) s
) WHERE model <> 'None'
"""


def enriched_sql(source_sql: str, family: str = "iPhone14") -> str:
    return f"""
SELECT model, feature_list, battery, upload_date, price, status, filled_location AS location, img_url
FROM ({classified_sql(source_sql, family)})
"""
