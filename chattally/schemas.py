"""Shared schema definitions for the library's inputs and outputs."""

# Maps the seven message columns, in export order, to their field names in the log's JSON.
WIRE_NAMES = {
    "date_text": "Date",
    "channel": "Channel",
    "server_id": "ServerID",
    "server_name": "ServerName",
    "user_id": "UserID",
    "message": "Message",
    "attachments": "Attachments",
}

# An exported message: seven string columns, mapped by position.
EXPORT_COLUMNS = tuple(WIRE_NAMES)

# A decoded message. It has no id, so identical rows are separate messages.
MESSAGE_COLUMNS = ("sent_at", *EXPORT_COLUMNS[1:])
MESSAGE_SCHEMA = "sent_at timestamp, " + ", ".join(
    f"{name} string" for name in MESSAGE_COLUMNS[1:]
)

# An archived message, with the number of the batch it arrived in.
DELIVERED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, batch_no int"

# The member directory: five string columns, mapped by position.
MEMBER_COLUMNS = ("member_id", "member_name", "nickname", "joined_at", "role_list")
MEMBER_SCHEMA = ", ".join(f"{name} string" for name in MEMBER_COLUMNS)

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
LOG_POSITION_SCHEMA = "log_partition bigint, log_offset bigint"
LOG_ENTRY_SCHEMA = f"{LOG_POSITION_SCHEMA}, appended_at timestamp, payload binary"

# Landing tables for raw files, with one row per record, file and line, respectively.
EXPORT_RECORD_SCHEMA = "file_id bigint, record_no bigint, record_text string"
EXPORT_FILE_SCHEMA = "file_id bigint, file_bytes binary"
MEMBER_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

STOP_WORD_SCHEMA = "word string"
