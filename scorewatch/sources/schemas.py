"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

LOAN_MONTHS = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("months_in_residence", T.IntegerType()),
        T.StructField("months_in_the_job", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("flag_res_phone", T.StringType()),
        T.StructField("quant_add_cards", T.IntegerType()),
        T.StructField("profession_code", T.StringType()),
        T.StructField("balance", T.LongType()),
        T.StructField("lgd", T.DoubleType()),
        T.StructField("is_sale", T.BooleanType()),
        T.StructField("bad", T.IntegerType()),
        T.StructField("score1", T.IntegerType()),
        T.StructField("score2", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# Columns every report needs from the loan panel.
PORTFOLIO_REQUIRED = (
    "loan_id",
    "period",
    "product",
    "balance",
    "lgd",
    "is_sale",
    "bad",
    "score1",
    "score2",
)

APPLICANTS = T.StructType(
    [
        T.StructField("applicant_id", T.LongType()),
        T.StructField("applied_on", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("months_in_residence", T.IntegerType()),
        T.StructField("months_in_the_job", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("flag_res_phone", T.StringType()),
        T.StructField("quant_add_cards", T.IntegerType()),
        T.StructField("profession_code", T.StringType()),
        T.StructField("bad", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("period", T.DateType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("bad_rate", T.DoubleType()),
        T.StructField("noise", T.DoubleType()),
    ]
)

SCORECARD_TERMS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField("last_n", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("variable", T.StringType()),
    ]
)

BY_NAME = {
    "loan_months": LOAN_MONTHS,
    "applicants": APPLICANTS,
    "scenarios": SCENARIOS,
    "scorecard_terms": SCORECARD_TERMS,
    "report_requests": REPORT_REQUESTS,
}
