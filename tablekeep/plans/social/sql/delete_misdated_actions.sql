SELECT * FROM user_action WHERE year(created_at) < 2000
