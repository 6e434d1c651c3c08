SELECT seq, data AS value FROM feed_frames WHERE event = 'message' AND json_valid(data)
