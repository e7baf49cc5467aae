"""Schema definitions for every table that the jobs read or write."""

from dataclasses import dataclass

EMBEDDING_DIMENSION = 768


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and upsert key columns."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()


ITEM_TYPE = (
    "struct<name:string,quantity:bigint,part_number:string,delivery_region:string>"
)

_MATCH_COLUMNS = (
    "match_rank int, product_id bigint, product_name string, part_number string, "
    "supplier_name string, email string, origin string, price float, score double, "
    "vector_similarity double, pn_score double"
)

# Input tables.

RAW_MAIL = Table(
    "raw_mail",
    "mail_id bigint, mailbox string, received_at timestamp, source_type string, "
    "unread boolean, content binary",
)
MAIL_PARTS = Table(
    "mail_parts",
    "message_id string, part_seq int, content_type string, disposition string, "
    "filename string, body_text string, payload binary",
)
MODEL_REPLIES = Table(
    "model_replies",
    "message_id string, attempt int, replied_at timestamp, response string",
)
REQUEST_ITEMS = Table(
    "request_items",
    "item_id bigint, message_id string, item_seq int, name string, quantity bigint, "
    "part_number string, delivery_region string, requested_at timestamp",
)
CATALOG_FILES = Table(
    "catalog_files",
    "file_id bigint, file_name string, uploaded_at timestamp, content binary",
)
SUPPLIER_PRODUCTS = Table(
    "supplier_products",
    "id bigint, name string, part_number string, category string, embedding array<float>, "
    "supplier_id bigint, price float, origin string",
)
SUPPLIER_SIGNUPS = Table(
    "supplier_signups",
    "signup_id bigint, name string, email string, submitted_at timestamp",
)
WORD_VECTORS = Table("word_vectors", "word string, embedding array<float>")
MATCH_REVIEWS = Table(
    "match_reviews",
    "review_id bigint, item_id bigint, product_id bigint, accepted boolean, reviewed_at timestamp",
)
TYPED_LOOKUPS = Table(
    "typed_lookups", "lookup_id bigint, typed_text string, typed_at timestamp"
)
WORDED_ITEMS = Table(
    "worded_items",
    "entry_id bigint, name string, quantity string, unit string, extracted_at timestamp",
)
BUYER_NOTES = Table(
    "buyer_notes",
    "note_id bigint, note_text string, "
    "marks array<struct<start_pos:int,length:int,label:string>>, written_at timestamp",
)
# Combined stream of mail and price lists. `kind` is `mail` or `price_list`, and `id` is unique per kind.
ARRIVALS = Table(
    "arrivals",
    "kind string, id bigint, arrived_at timestamp, source_type string, content binary",
)

# Catalog tables.

SUPPLIERS = Table("suppliers", "id bigint, name string, email string", ("id",))
PRODUCTS = Table(
    "products",
    f"{SUPPLIER_PRODUCTS.ddl}, file_id bigint, row_no int, arrived_at timestamp",
    ("id",),
)
PRICE_LISTS = Table(
    "price_lists",
    "file_id bigint, path string, outcome string, products_added bigint, reason string, "
    "lowest_unknown_id bigint",
    ("file_id",),
)
PRODUCT_INDEX = Table(
    "product_index",
    "cell bigint, embedding binary, "
    "members array<struct<product_id:bigint,part_words:string,origin:string,boost:double,offered_at:bigint>>",
)
CLUSTERED_INDEX = Table("clustered_index", PRODUCT_INDEX.ddl)
INDEX_CENTRES = Table("index_centres", "cluster_id int, embedding array<float>")

# File ledger: the latest version and processing outcome of each file in the ingested folders.

FILES = Table(
    "files",
    "folder string, path string, stamp string, file_id bigint, byte_count bigint, content_md5 string, "
    "poll_no int, outcome string, reason string, message_id string, products_added bigint, "
    "taken_file_id bigint, taken_message_id string, taken_poll_no int",
    ("folder", "path"),
)
LISTING_CHECKSUMS = Table(
    "listing_checksums",
    "folder string, kind string, hour bigint, checksum bigint",
    ("folder", "kind"),
)

# Mail and derived tables.

MESSAGE_LOG = Table(
    "message_log",
    "message_id string, subject string, email_from string, logged_at timestamp, status string",
    ("message_id",),
)
MESSAGES = Table(
    "messages",
    "message_id string, mail_id bigint, subject string, email_from string, email_to string, "
    "date_header string, clean_text string, attachment_count int, hashed boolean",
    ("message_id",),
)
ATTACHMENTS = Table(
    "attachments",
    "message_id string, att_seq int, filename string, payload binary, file_text string",
    ("message_id", "att_seq"),
)
MODEL_ANSWERS = Table(
    "model_answers",
    "message_id string, attempt int, prompt_md5 string, asked_at timestamp, response string, "
    f"call_error string, verdict string, due_date date, items array<{ITEM_TYPE}>",
    ("message_id", "attempt"),
)
BIDS = Table(
    "bids",
    "message_id string, route string, calls int, accepted boolean, due_date date, "
    f"item_count int, items array<{ITEM_TYPE}>",
    ("message_id",),
)
LINE_ITEMS = Table(
    "line_items",
    "message_id string, item_seq int, name string, quantity bigint, part_number string, "
    "delivery_region string",
    ("message_id", "item_seq"),
)
MATCHES = Table(
    "matches",
    f"message_id string, item_seq int, {_MATCH_COLUMNS}",
    ("message_id", "item_seq"),
)
DRAFTS = Table(
    "drafts",
    "message_id string, path string, offers array<struct<item_seq:int,quantity:bigint,product_name:string,"
    "part_number:string,supplier_name:string,email:string,price:float,origin:string>>, unmatched_items int",
    ("message_id",),
)
ITEM_MATCHES = Table("item_matches", f"item_id bigint, {_MATCH_COLUMNS}", ("item_id",))
MATCH_EXPORT = Table(
    "match_export",
    "item_id bigint, message_id string, line_item string, match_count int, "
    "matches array<struct<product_id:bigint,product_name:string,part_number:string,"
    "supplier_name:string,email:string,origin:string,price:float,score:double>>",
)
REJECTS = Table(
    "rejects",
    "stage string, source_key string, record_no int, reason string, path string",
    ("stage", "source_key", "record_no"),
)

# Tables maintained by streaming jobs.

CURRENT_MATCHES = Table(
    "current_matches",
    "item_id bigint, match_rank int, product_id bigint, hybrid_score double, score double",
    ("item_id",),
)
INTAKE_COUNTS = Table(
    "intake_counts",
    "mailbox string, received_day date, deliveries bigint, total_bytes bigint, unreadable bigint",
    ("mailbox", "received_day"),
)
INTAKE_ALERTS = Table(
    "intake_alerts",
    "mail_id bigint, mailbox string, received_at timestamp, reason string",
    ("mail_id",),
)
RETRY_STATUS = Table(
    "retry_status",
    "message_id string, replies int, outcome string, accepted_attempt int, due_date date, "
    "item_count int",
    ("message_id",),
)

# Trained models.

CLUSTER_CENTRES = Table(
    "cluster_centres", "cluster_id int, members bigint, embedding array<float>"
)
PRODUCT_CLUSTERS = Table(
    "product_clusters", "product_id bigint, cluster_id int, centre_similarity double"
)
MATCH_WEIGHTS = Table(
    "match_weights",
    "examples bigint, intercept double, vector_weight double, pn_weight double, log_loss double",
)
_WORD_MODEL_DDL = "fold int, token string, label string, weight double"
CATEGORY_MODEL = Table("category_model", _WORD_MODEL_DDL)
ROUTE_MODEL = Table("route_model", _WORD_MODEL_DDL)
CATEGORY_AGREEMENT = Table(
    "category_agreement", "reviews bigint, agreeing bigint, agreement double"
)
