-- The calls that a pitch can get.
SELECT unnest([
    'BallCalled', 'BallInDirt', 'BallIntentional', 'FoulBall', 'FoulBallFieldable',
    'FoulBallNotFieldable', 'HitByPitch', 'InPlay', 'StrikeCalled', 'StrikeSwinging'
])
