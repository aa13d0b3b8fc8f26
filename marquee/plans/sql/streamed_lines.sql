-- Every rating-topic message as received.
SELECT msg_partition, msg_offset, value FROM rating_lines
