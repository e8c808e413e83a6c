SELECT DISTINCT *
FROM (
    SELECT 'post.user_id' AS link, post_id AS row_id, user_id::VARCHAR AS missing_value
    FROM post ANTI JOIN user_account USING (user_id)
    UNION ALL SELECT 'post_comment.user_id', comment_id, user_id
              FROM post_comment ANTI JOIN user_account USING (user_id)
    UNION ALL SELECT 'post_comment.post_id', comment_id, post_id FROM post_comment ANTI JOIN post USING (post_id)
    UNION ALL SELECT 'post_comment.parent_comment_id', comment_id, parent_comment_id
              FROM post_comment reply ANTI JOIN post_comment parent ON parent.comment_id = reply.parent_comment_id
    UNION ALL SELECT 'user_action.post_id', action_id, post_id FROM user_action ANTI JOIN post USING (post_id)
    UNION ALL SELECT 'user_action.comment_id', action_id, comment_id
              FROM user_action ANTI JOIN post_comment USING (comment_id)
    UNION ALL SELECT 'user_action.username', action_id, username
              FROM user_action ANTI JOIN user_account USING (username)
    UNION ALL SELECT 'user_action.followed_username', action_id, followed_username
              FROM user_action ANTI JOIN user_account ON user_account.username = followed_username
    UNION ALL SELECT 'payment.rental_id', payment_id, rental_id FROM payment ANTI JOIN rental USING (rental_id)
    UNION ALL SELECT 'rental.inventory_id', rental_id, inventory_id FROM rental ANTI JOIN inventory USING (inventory_id)
    UNION ALL SELECT 'inventory.film_id', inventory_id, film_id FROM inventory ANTI JOIN film USING (film_id)
    UNION ALL SELECT 'inventory.store_id', inventory_id, store_id FROM inventory ANTI JOIN store USING (store_id)
)
WHERE missing_value IS NOT NULL
