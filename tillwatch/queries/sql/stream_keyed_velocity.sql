SELECT * FROM ${stream_velocity}
