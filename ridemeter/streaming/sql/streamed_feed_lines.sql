SELECT replace(value, chr(10), chr(13)) AS value FROM ride_feed
