SELECT * FROM build_abuse_flags
