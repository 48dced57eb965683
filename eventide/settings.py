"""Business values the jobs use by default; every job takes them as parameters."""

# Event kind of a login and of a sign-up.
LOGIN_EVENT = "ztxx_dl"
SIGNUP_EVENT = "ztxx_zc"

# Value of extend7 that marks a successful login.
LOGIN_SUCCESS = "SUCCESS"

# Values of event_target_spare1 that mark a successful sign-up
# ("注册成功" means "registration succeeded"), and of event_target_spare2.
SIGNUP_SUCCESS_PRIMARY = ("SUCCESS", "注册成功")
SIGNUP_SUCCESS_SECONDARY = ("SUCCESS",)

# College kept by the roster join ("School of Design").
ROSTER_COLLEGE = "设计学院"

# Field separator of the warehouse extracts.
ROSTER_SEPARATOR = "\u0001"

# Users whose events are to be erased.
USERS_TO_ERASE = ("u8800000000000000001", "u100000007")

# Topics and consumer groups of the two streams.
EVENT_TOPIC = "app_events"
EVENT_GROUP = "rt_counter"
TEXT_TOPIC = "text_feed"
TEXT_GROUP = "offset_keeper"

# Micro-batch settings of the two streaming jobs.
EVENT_TRIGGER = "3 seconds"
OFFSET_TRIGGER = "5 seconds"
MAX_RECORDS_PER_BATCH = 9000

# Reasons attached to rejected event records.
REASON_MALFORMED = "malformed"
REASON_NO_FIRST_ELEMENT = "no_first_element"
REASON_BAD_TIMESTAMP = "bad_timestamp"
