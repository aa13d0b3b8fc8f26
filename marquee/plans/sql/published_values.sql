-- Every event-topic value, byte for byte.
SELECT value FROM event_msgs
