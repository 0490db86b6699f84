"""Arrow schemas of the input tables, for tests that build their own rows."""

import pyarrow as pa

TS = pa.timestamp("us", tz="UTC")

SENTENCES = pa.schema([("sentence_id", pa.int64()), ("ts", TS), ("sentence", pa.string())])
NUMBERS = pa.schema([("msg_id", pa.int64()), ("ts", TS), ("value", pa.int32())])
QUOTES = pa.schema([("quote_id", pa.int64()), ("ts", TS), ("symbol", pa.string()),
                    ("price", pa.float64())])
COUNTY = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())])
GOODS = pa.schema([("goods_id", pa.string()), ("goods_code", pa.string()),
                   ("goods_name", pa.string()), ("listed_at", TS)])
ORDERS = pa.schema([("order_id", pa.string()), ("goods_id", pa.string()), ("price", pa.string())])
POSTS = pa.schema([("url", pa.string()), ("user_id", pa.string()), ("posted_at", TS)])
FOLLOWS = pa.schema([("user_id", pa.string()), ("follower", pa.string())])
SEARCH = pa.schema([("log_id", pa.int64()), ("ts", TS), ("user_id", pa.string()),
                    ("query", pa.string()), ("rank", pa.int32()), ("click_order", pa.int32()),
                    ("url", pa.string())])
MESSAGES = pa.schema([("msg_id", pa.int64()), ("ts", TS), ("value", pa.string())])
STUDENTS = pa.schema([("sid", pa.int64()), ("sname", pa.string()), ("ssex", pa.int32()),
                      ("chinese", pa.int32()), ("math", pa.int32()), ("english", pa.int32()),
                      ("score", pa.float64())])
PAYMENTS = pa.schema([("line_id", pa.int64()), ("line", pa.string())])
