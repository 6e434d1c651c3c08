SELECT seq, event, frame_id, data, timezone('UTC', received_at) AS received_at
FROM feed_frames WHERE event = 'message'
